-- Draft orders more than 30 days (2,592,000,000 ms) before as_of 2026-07-01T00:00:00Z, with counterparty name.
WITH o AS ({{order_instants}})
SELECT o.order_id, o.order_type, o.order_number, o.status, o.order_date,
       CASE WHEN o.order_type = 'PO' THEN (SELECT v.name FROM vendor_accounts v WHERE v.vendor_id = o.party_id)
            ELSE (SELECT c.name FROM customers c WHERE c.customer_id = o.party_id) END AS counterparty_name,
       CAST(trunc((epoch_ms(TIMESTAMP '2026-07-01 00:00:00') - o.instant_ms) / 86400000.0) AS BIGINT) AS days_old,
       'Draft order older than 30 days' AS issue_description
FROM o
WHERE o.status = 'Draft'
  AND epoch_ms(TIMESTAMP '2026-07-01 00:00:00') - o.instant_ms > 2592000000
