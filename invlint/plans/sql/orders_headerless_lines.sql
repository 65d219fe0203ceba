-- Order lines whose header id is NULL or matches no order.
SELECT purchase_order_line_id AS line_id, 'PO' AS order_type, purchase_order_id AS order_id, product_id
FROM purchase_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders h WHERE h.purchase_order_id = l.purchase_order_id)
UNION ALL
SELECT sales_order_line_id, 'SO', sales_order_id, product_id
FROM sales_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM sales_orders h WHERE h.sales_order_id = l.sales_order_id)
