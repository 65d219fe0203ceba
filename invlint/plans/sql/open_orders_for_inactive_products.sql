-- Lines of Draft, Issued or Partial orders per missing or inactive product, with the oldest and newest readable order dates.
WITH o AS ({{order_instants}}),
lines AS (
  SELECT 'PO' AS order_type, purchase_order_id AS order_id, product_id FROM purchase_order_lines
  UNION ALL
  SELECT 'SO', sales_order_id, product_id FROM sales_order_lines
),
open_lines AS (
  SELECT lines.order_type, lines.order_id, lines.product_id, o.order_date, o.instant_ms
  FROM lines JOIN o ON o.order_type = lines.order_type AND o.order_id = lines.order_id
  WHERE o.status IN ('Draft', 'Issued', 'Partial')
),
agg AS (
  SELECT product_id,
         COUNT(*) AS open_line_count,
         SUM(CASE WHEN order_type = 'PO' THEN 1 ELSE 0 END) AS purchase_line_count,
         SUM(CASE WHEN order_type = 'SO' THEN 1 ELSE 0 END) AS sales_line_count,
         COUNT(DISTINCT (order_type, order_id)) AS open_order_count,
         first(order_date ORDER BY instant_ms, order_date) FILTER (WHERE instant_ms IS NOT NULL) AS oldest_order_date,
         first(order_date ORDER BY instant_ms DESC, order_date DESC) FILTER (WHERE instant_ms IS NOT NULL) AS newest_order_date,
         MIN(instant_ms) AS oldest_ms
  FROM open_lines GROUP BY product_id
)
SELECT agg.product_id, p.name AS product_name,
       CASE WHEN p.product_id IS NULL THEN 'Product deleted' ELSE 'Product inactive' END AS issue_description,
       open_line_count, purchase_line_count, sales_line_count, open_order_count,
       oldest_order_date, newest_order_date,
       CAST(trunc((epoch_ms(TIMESTAMP '2026-07-01 00:00:00') - oldest_ms) / 86400000.0) AS BIGINT) AS oldest_age_days
FROM agg LEFT JOIN products p ON p.product_id = agg.product_id
WHERE p.product_id IS NULL OR p.is_active = 0
