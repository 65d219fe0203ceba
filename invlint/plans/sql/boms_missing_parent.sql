-- BOM rows whose parent is NULL or matches no product, with whether the child exists.
SELECT b.item_bom_id, b.product_id, b.child_product_id, b.uom_name,
       EXISTS (SELECT 1 FROM products c WHERE c.product_id = b.child_product_id) AS child_exists
FROM item_boms b
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = b.product_id)
