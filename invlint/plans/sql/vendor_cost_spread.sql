-- Products for which two different vendors' positive costs differ by at least a factor of 2.
WITH c AS (
  SELECT product_id, vendor_id,
         COALESCE(TRY_CAST(regexp_extract(cost, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) AS v
  FROM vendor_items
  WHERE product_id IS NOT NULL AND vendor_id IS NOT NULL AND cost IS NOT NULL
), pairs AS (
  SELECT low.product_id, low.v AS min_cost, high.v AS max_cost,
         ROW_NUMBER() OVER (PARTITION BY low.product_id ORDER BY high.v / low.v DESC, low.v) AS nth
  FROM c low JOIN c high ON low.product_id = high.product_id AND low.vendor_id <> high.vendor_id
  WHERE low.v > 0 AND high.v >= 2 * low.v
)
SELECT product_id, (SELECT p.name FROM products p WHERE p.product_id = pairs.product_id) AS name,
       (SELECT CAST(COUNT(DISTINCT vendor_id) AS BIGINT) FROM c WHERE c.product_id = pairs.product_id AND v > 0) AS vendor_count,
       min_cost, max_cost, max_cost / min_cost AS spread_ratio
FROM pairs WHERE nth = 1
