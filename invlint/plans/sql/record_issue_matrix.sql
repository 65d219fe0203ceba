-- Per flagged product: the sorted detectors naming it, their number and the findings counted.
WITH hits AS (
  SELECT product_id AS pid, 'products_missing_cost' AS detector FROM ({{products_missing_cost}})
  UNION ALL SELECT product_id, 'products_duplicate_names' FROM ({{products_duplicate_names}})
  UNION ALL SELECT product_id, 'products_no_vendor' FROM ({{products_no_vendor}})
  UNION ALL SELECT product_id, 'products_inactive_in_active_boms' FROM ({{products_inactive_in_active_boms}})
  UNION ALL SELECT product_id, 'products_inconsistent_units' FROM ({{products_inconsistent_units}})
  UNION ALL SELECT product_id, 'orders_orphaned_lines' FROM ({{orders_orphaned_lines}})
  UNION ALL SELECT product_id, 'inventory_negative_stock' FROM ({{inventory_negative_stock}})
  UNION ALL SELECT product_id, 'inventory_phantom_stock' FROM ({{inventory_phantom_stock}})
  UNION ALL SELECT child_product_id, 'products_orphaned_boms' FROM ({{products_orphaned_boms}})
)
SELECT p.product_id, p.name, list_sort(list_distinct(list(h.detector))) AS detectors,
       CAST(COUNT(DISTINCT h.detector) AS INTEGER) AS detector_count, CAST(COUNT(*) AS BIGINT) AS finding_count
FROM products p JOIN hits h ON h.pid = p.product_id
GROUP BY p.product_id, p.name
