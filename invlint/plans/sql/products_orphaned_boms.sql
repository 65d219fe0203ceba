-- BOM rows of active parents whose child product is missing or inactive.
SELECT b.item_bom_id, b.product_id AS parent_product_id, par.name AS parent_name,
       b.child_product_id, ch.name AS child_name, ch.is_active AS child_is_active,
       CASE WHEN ch.product_id IS NULL THEN 'Child product deleted' ELSE 'Child product inactive' END AS issue_description
FROM item_boms b
JOIN products par ON par.product_id = b.product_id AND par.is_active = 1
LEFT JOIN products ch ON ch.product_id = b.child_product_id
WHERE ch.product_id IS NULL OR ch.is_active = 0
