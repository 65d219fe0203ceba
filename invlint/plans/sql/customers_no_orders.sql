-- Customers that no sales order names.
SELECT c.customer_id, c.name, c.customer_code, c.is_active, c.last_modified_date_time,
       'No order history' AS issue_description
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM sales_orders so WHERE so.customer_id = c.customer_id)
