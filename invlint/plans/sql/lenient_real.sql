-- Every cost and stock-quantity text with its leading decimal number (0.0 when none, NULL stays NULL).
WITH texts AS (
  SELECT 'vendor_items' AS source_table, vendor_item_id AS record_id, cost AS raw_text FROM vendor_items
  UNION ALL
  SELECT 'inventory_lines', inventory_line_id, quantity_on_hand FROM inventory_lines
)
SELECT source_table, record_id, raw_text,
       CASE WHEN raw_text IS NULL THEN NULL
            ELSE COALESCE(TRY_CAST(regexp_extract(raw_text, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0)
       END AS value
FROM texts
