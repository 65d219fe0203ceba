-- Per entity table: records, distinct records flagged by its detectors, and their share.
WITH flags AS (
  SELECT 'products' AS table_name, product_id AS id FROM ({{products_missing_cost}})
  UNION ALL SELECT 'products', product_id FROM ({{products_duplicate_names}})
  UNION ALL SELECT 'products', product_id FROM ({{products_no_vendor}})
  UNION ALL SELECT 'products', product_id FROM ({{products_inactive_in_active_boms}})
  UNION ALL SELECT 'item_boms', item_bom_id FROM ({{products_orphaned_boms}})
  UNION ALL SELECT 'vendor_accounts', vendor_id FROM ({{vendors_no_products}})
  UNION ALL SELECT 'vendor_accounts', vendor_id FROM ({{vendors_duplicate_names}})
  UNION ALL SELECT 'customers', customer_id FROM ({{customers_duplicate_names}})
  UNION ALL SELECT 'customers', customer_id FROM ({{customers_no_orders}})
  UNION ALL SELECT CASE order_type WHEN 'PO' THEN 'purchase_orders' ELSE 'sales_orders' END, order_id FROM ({{orders_stale_draft}})
  UNION ALL SELECT CASE order_type WHEN 'PO' THEN 'purchase_order_lines' ELSE 'sales_order_lines' END, line_id FROM ({{orders_orphaned_lines}})
  UNION ALL SELECT 'inventory_lines', inventory_line_id FROM ({{inventory_negative_stock}})
  UNION ALL SELECT 'inventory_lines', inventory_line_id FROM ({{inventory_phantom_stock}})
), counts AS (
  SELECT 'products' AS table_name, COUNT(*) AS n FROM products
  UNION ALL SELECT 'item_boms', COUNT(*) FROM item_boms
  UNION ALL SELECT 'vendor_accounts', COUNT(*) FROM vendor_accounts
  UNION ALL SELECT 'customers', COUNT(*) FROM customers
  UNION ALL SELECT 'purchase_orders', COUNT(*) FROM purchase_orders
  UNION ALL SELECT 'sales_orders', COUNT(*) FROM sales_orders
  UNION ALL SELECT 'purchase_order_lines', COUNT(*) FROM purchase_order_lines
  UNION ALL SELECT 'sales_order_lines', COUNT(*) FROM sales_order_lines
  UNION ALL SELECT 'inventory_lines', COUNT(*) FROM inventory_lines
)
SELECT c.table_name, CAST(c.n AS BIGINT) AS record_count,
       CAST((SELECT COUNT(DISTINCT f.id) FROM flags f WHERE f.table_name = c.table_name) AS BIGINT) AS flagged_records,
       CASE WHEN c.n = 0 THEN NULL
            ELSE (SELECT COUNT(DISTINCT f.id) FROM flags f WHERE f.table_name = c.table_name) / c.n END AS flagged_share
FROM counts c
