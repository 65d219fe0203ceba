-- Stock lines whose product or location is NULL or unknown.
WITH checked AS (
  SELECT il.*,
         NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = il.product_id) AS no_product,
         NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = il.location_id) AS no_location
  FROM inventory_lines il
)
SELECT inventory_line_id, product_id, location_id, quantity_on_hand,
       CASE WHEN quantity_on_hand IS NULL THEN NULL
            ELSE COALESCE(TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0)
       END AS quantity,
       CASE WHEN no_product AND no_location THEN 'both' WHEN no_product THEN 'product' ELSE 'location' END AS missing
FROM checked WHERE no_product OR no_location
