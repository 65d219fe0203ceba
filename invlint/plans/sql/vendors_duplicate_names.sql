-- Vendors whose non-empty name is held by more than one vendor, with the group size.
SELECT v.vendor_id, v.name, v.vendor_code, v.is_active, v.last_modified_date_time,
       (SELECT COUNT(*) FROM vendor_accounts w WHERE w.name = v.name) AS duplicate_count,
       'Duplicate vendor name' AS issue_description
FROM vendor_accounts v
WHERE v.name IS NOT NULL AND v.name <> ''
  AND EXISTS (SELECT 1 FROM vendor_accounts w WHERE w.name = v.name AND w.vendor_id <> v.vendor_id)
ORDER BY v.name, v.last_modified_date_time DESC NULLS LAST
