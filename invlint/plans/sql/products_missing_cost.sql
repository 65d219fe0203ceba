-- Active products whose highest vendor cost (leading number of the cost text, else 0.0) is absent or zero.
SELECT p.product_id, p.name, p.sku, p.item_type, p.is_active,
       0.0::DOUBLE AS max_vendor_cost, 'No vendor cost defined' AS issue_description
FROM products p
WHERE p.is_active = 1
  AND COALESCE((
        SELECT MAX(CASE WHEN vi.cost IS NULL THEN NULL ELSE COALESCE(TRY_CAST(regexp_extract(vi.cost, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) END)
        FROM vendor_items vi WHERE vi.product_id = p.product_id), 0.0) = 0.0
