-- NULL and dangling references of every foreign key column.
WITH refs AS (
  SELECT 'vendor_items' AS table_name, 'vendor_id' AS column_name, 'vendor_accounts' AS target_table, vendor_id AS v,
         vendor_id IN (SELECT vendor_id FROM vendor_accounts) AS hit FROM vendor_items
  UNION ALL SELECT 'vendor_items', 'product_id', 'products', product_id, product_id IN (SELECT product_id FROM products) FROM vendor_items
  UNION ALL SELECT 'item_boms', 'product_id', 'products', product_id, product_id IN (SELECT product_id FROM products) FROM item_boms
  UNION ALL SELECT 'item_boms', 'child_product_id', 'products', child_product_id, child_product_id IN (SELECT product_id FROM products) FROM item_boms
  UNION ALL SELECT 'inventory_lines', 'product_id', 'products', product_id, product_id IN (SELECT product_id FROM products) FROM inventory_lines
  UNION ALL SELECT 'inventory_lines', 'location_id', 'locations', location_id, location_id IN (SELECT location_id FROM locations) FROM inventory_lines
  UNION ALL SELECT 'purchase_orders', 'vendor_id', 'vendor_accounts', vendor_id, vendor_id IN (SELECT vendor_id FROM vendor_accounts) FROM purchase_orders
  UNION ALL SELECT 'sales_orders', 'customer_id', 'customers', customer_id, customer_id IN (SELECT customer_id FROM customers) FROM sales_orders
  UNION ALL SELECT 'purchase_order_lines', 'purchase_order_id', 'purchase_orders', purchase_order_id, purchase_order_id IN (SELECT purchase_order_id FROM purchase_orders) FROM purchase_order_lines
  UNION ALL SELECT 'purchase_order_lines', 'product_id', 'products', product_id, product_id IN (SELECT product_id FROM products) FROM purchase_order_lines
  UNION ALL SELECT 'sales_order_lines', 'sales_order_id', 'sales_orders', sales_order_id, sales_order_id IN (SELECT sales_order_id FROM sales_orders) FROM sales_order_lines
  UNION ALL SELECT 'sales_order_lines', 'product_id', 'products', product_id, product_id IN (SELECT product_id FROM products) FROM sales_order_lines
)
SELECT table_name, column_name, target_table,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_refs,
       CAST(COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS dangling_refs,
       CAST(COUNT(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS dangling_distinct
FROM refs GROUP BY ALL
