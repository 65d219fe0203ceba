-- Products sharing a non-empty stock code with another product.
SELECT product_id, sku, name, is_active, duplicate_count
FROM (SELECT *, CAST(COUNT(*) OVER (PARTITION BY sku) AS BIGINT) AS duplicate_count FROM products WHERE sku <> '')
WHERE duplicate_count > 1
