-- Inactive products used by active parents: BOM row count and sorted distinct parent names.
SELECT p.product_id, p.name, p.sku, p.is_active,
       COUNT(*)::BIGINT AS bom_usage_count,
       (SELECT string_agg(DISTINCT par2.name, ',' ORDER BY par2.name)
          FROM item_boms b2 JOIN products par2 ON par2.product_id = b2.product_id
         WHERE b2.child_product_id = p.product_id AND par2.is_active = 1) AS used_in_products,
       'Inactive but used in active BOMs' AS issue_description
FROM products p
JOIN item_boms b ON b.child_product_id = p.product_id
JOIN products par ON par.product_id = b.product_id
WHERE p.is_active = 0 AND par.is_active = 1
GROUP BY p.product_id, p.name, p.sku, p.is_active
