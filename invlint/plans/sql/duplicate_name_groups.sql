-- One row per exactly repeated non-empty name of products, vendors or customers.
SELECT 'products' AS table_name, name, CAST(COUNT(*) AS BIGINT) AS member_count,
       CAST(COUNT(*) FILTER (WHERE is_active = 1) AS BIGINT) AS active_count, list_sort(list_distinct(list(product_id))) AS member_ids
FROM products WHERE name <> '' GROUP BY name HAVING COUNT(*) > 1
UNION ALL
SELECT 'vendor_accounts', name, CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) FILTER (WHERE is_active = 1) AS BIGINT), list_sort(list_distinct(list(vendor_id)))
FROM vendor_accounts WHERE name <> '' GROUP BY name HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers', name, CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) FILTER (WHERE is_active = 1) AS BIGINT), list_sort(list_distinct(list(customer_id)))
FROM customers WHERE name <> '' GROUP BY name HAVING COUNT(*) > 1
