-- Stock lines at known products and locations with the quantity text read as its leading number.
SELECT il.inventory_line_id, il.product_id, p.name AS product_name, p.sku, il.location_id,
       l.name AS location_name, l.is_active AS location_is_active,
       CASE WHEN il.quantity_on_hand IS NULL THEN NULL ELSE COALESCE(TRY_CAST(regexp_extract(il.quantity_on_hand, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) END AS quantity_on_hand
FROM inventory_lines il
JOIN products p ON p.product_id = il.product_id
JOIN locations l ON l.location_id = il.location_id
