-- Vendors and customers sharing a non-empty code with another row of the same table.
SELECT 'vendor_accounts' AS table_name, vendor_id AS record_id, vendor_code AS code, name, duplicate_count
FROM (SELECT *, CAST(COUNT(*) OVER (PARTITION BY vendor_code) AS BIGINT) AS duplicate_count FROM vendor_accounts WHERE vendor_code <> '')
WHERE duplicate_count > 1
UNION ALL
SELECT 'customers', customer_id, customer_code, name, duplicate_count
FROM (SELECT *, CAST(COUNT(*) OVER (PARTITION BY customer_code) AS BIGINT) AS duplicate_count FROM customers WHERE customer_code <> '')
WHERE duplicate_count > 1
