-- Order numbers used by more than one purchase order, or by more than one sales order.
SELECT 'PO' AS order_type, order_number, CAST(COUNT(*) AS BIGINT) AS order_count, list_sort(list(purchase_order_id)) AS order_ids
FROM purchase_orders WHERE order_number <> '' GROUP BY order_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'SO', order_number, CAST(COUNT(*) AS BIGINT), list_sort(list(sales_order_id))
FROM sales_orders WHERE order_number <> '' GROUP BY order_number HAVING COUNT(*) > 1
