-- Time-of-day dimension: distinct microseconds since midnight, NULL last.
WITH t AS (
  SELECT DISTINCT epoch_us(rated_at) - epoch_us(date_trunc('day', rated_at)) AS tod FROM ratings
)
SELECT row_number() OVER (ORDER BY tod ASC NULLS LAST) AS dim_time_id,
       tod AS "timestamp",
       tod // 3600000000 AS hour,
       CASE WHEN tod // 3600000000 < 12 THEN 'AM' ELSE 'PM' END AS am_pm
FROM t
