-- Products whose non-empty name is held by more than one product, with the group size.
SELECT p.product_id, p.name, p.sku, p.item_type, p.is_active, p.last_modified_date_time,
       (SELECT COUNT(*) FROM products q WHERE q.name = p.name) AS duplicate_count,
       'Duplicate product name' AS issue_description
FROM products p
WHERE p.name IS NOT NULL AND p.name <> ''
  AND EXISTS (SELECT 1 FROM products q WHERE q.name = p.name AND q.product_id <> p.product_id)
ORDER BY p.name, p.last_modified_date_time DESC NULLS LAST
