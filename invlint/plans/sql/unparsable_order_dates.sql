-- Orders whose date text is present but not an accepted instant.
SELECT order_id, order_type, status, order_date
FROM ({{order_instants}})
WHERE order_date IS NOT NULL AND instant_ms IS NULL
