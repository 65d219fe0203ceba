-- BOM rows whose unit text differs from the child's standard unit text.
SELECT ch.product_id, ch.name, ch.standard_uom_name, b.uom_name AS bom_uom_name,
       par.name AS parent_product, 'UOM mismatch between product and BOM' AS issue_description
FROM item_boms b
JOIN products ch ON ch.product_id = b.child_product_id
JOIN products par ON par.product_id = b.product_id
WHERE ch.standard_uom_name IS NOT NULL AND b.uom_name IS NOT NULL
  AND ch.standard_uom_name <> b.uom_name
