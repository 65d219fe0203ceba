-- Every order's date as an instant with its age at 2026-07-01T00:00:00Z in milliseconds and whole days.
WITH instants AS ({{order_instants}}),
aged AS (
  SELECT *, epoch_ms(TIMESTAMP '2026-07-01 00:00:00') - instant_ms AS age_ms FROM instants
)
SELECT order_id, order_type, order_date,
       make_timestamp(instant_ms * 1000) AS order_instant,
       age_ms,
       CAST(trunc(age_ms / 86400000.0) AS BIGINT) AS days_old
FROM aged
