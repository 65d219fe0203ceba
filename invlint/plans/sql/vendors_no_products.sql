-- Vendors with no vendor item.
SELECT v.vendor_id, v.name, v.vendor_code, v.is_active, v.last_modified_date_time,
       'No products linked' AS issue_description
FROM vendor_accounts v
WHERE NOT EXISTS (SELECT 1 FROM vendor_items vi WHERE vi.vendor_id = v.vendor_id)
