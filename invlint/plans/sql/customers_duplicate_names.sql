-- Customers whose non-empty name is held by more than one customer, with the group size.
SELECT c.customer_id, c.name, c.customer_code, c.is_active, c.last_modified_date_time,
       (SELECT COUNT(*) FROM customers d WHERE d.name = c.name) AS duplicate_count,
       'Duplicate customer name' AS issue_description
FROM customers c
WHERE c.name IS NOT NULL AND c.name <> ''
  AND EXISTS (SELECT 1 FROM customers d WHERE d.name = c.name AND d.customer_id <> c.customer_id)
ORDER BY c.name, c.last_modified_date_time DESC NULLS LAST
