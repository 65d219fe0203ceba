-- Vendor-product pairs linked by more than one vendor item, with the distinct costs read.
SELECT vendor_id, product_id, CAST(COUNT(*) AS BIGINT) AS link_count,
       list_sort(list(vendor_item_id)) AS vendor_item_ids,
       CAST(COUNT(DISTINCT CASE WHEN cost IS NULL THEN NULL
            ELSE COALESCE(TRY_CAST(regexp_extract(cost, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) END) AS BIGINT) AS distinct_costs
FROM vendor_items
WHERE vendor_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY vendor_id, product_id HAVING COUNT(*) > 1
