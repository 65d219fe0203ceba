-- BOM rows whose component is the parent product itself.
SELECT b.item_bom_id, b.product_id, b.uom_name, (SELECT p.name FROM products p WHERE p.product_id = b.product_id) AS product_name
FROM item_boms b WHERE b.product_id = b.child_product_id
