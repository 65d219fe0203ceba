-- Every order with its date read as epoch milliseconds (NULL when the text is not an accepted instant).
WITH raw AS (
  SELECT purchase_order_id AS order_id, 'PO' AS order_type, vendor_id AS party_id, order_number, status, order_date FROM purchase_orders
  UNION ALL
  SELECT sales_order_id, 'SO', customer_id, order_number, status, order_date FROM sales_orders
), parts AS (
  SELECT *, regexp_extract(order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['d', 'hm', 's', 'f', 'z']) AS m,
         regexp_full_match(order_date, '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AS ok
  FROM raw
)
SELECT order_id, order_type, party_id, order_number, status, order_date,
       CASE WHEN ok THEN
         epoch_ms(TRY_CAST(m.d || ' ' || COALESCE(NULLIF(m.hm, ''), '00:00') || ':' || COALESCE(NULLIF(m.s, ''), '00') AS TIMESTAMP))
         + COALESCE(TRY_CAST(rpad(left(m.f, 3), 3, '0') AS BIGINT), 0)
         - CASE WHEN m.z IN ('', 'Z') THEN 0
                ELSE (CASE WHEN left(m.z, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(m.z, 2, 2) AS BIGINT) * 3600000 + CAST(substr(m.z, 5, 2) AS BIGINT) * 60000) END
       END AS instant_ms
FROM parts
