-- Active stock-type products with no vendor item.
SELECT p.product_id, p.name, p.sku, p.item_type, p.is_active, 'No vendor linked' AS issue_description
FROM products p
WHERE p.is_active = 1
  AND p.item_type IN ('Stocked', 'Serialized', 'Lot Tracked', 'Non-Stocked')
  AND NOT EXISTS (SELECT 1 FROM vendor_items vi WHERE vi.product_id = p.product_id)
