-- Vendor item links whose vendor or product is NULL or unknown.
WITH checked AS (
  SELECT vi.*,
         NOT EXISTS (SELECT 1 FROM vendor_accounts v WHERE v.vendor_id = vi.vendor_id) AS no_vendor,
         NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = vi.product_id) AS no_product
  FROM vendor_items vi
)
SELECT vendor_item_id, vendor_id, product_id, cost,
       CASE WHEN no_vendor AND no_product THEN 'both' WHEN no_vendor THEN 'vendor' ELSE 'product' END AS missing
FROM checked WHERE no_vendor OR no_product
