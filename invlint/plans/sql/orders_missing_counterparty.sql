-- Orders whose vendor or customer is NULL or unknown.
SELECT purchase_order_id AS order_id, 'PO' AS order_type, order_number, status, vendor_id AS counterparty_id,
       CASE WHEN vendor_id IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM purchase_orders po
WHERE vendor_id IS NULL OR NOT EXISTS (SELECT 1 FROM vendor_accounts v WHERE v.vendor_id = po.vendor_id)
UNION ALL
SELECT sales_order_id, 'SO', order_number, status, customer_id,
       CASE WHEN customer_id IS NULL THEN 'missing' ELSE 'unknown' END
FROM sales_orders so
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = so.customer_id)
