-- Type 0 dates: dates before 2020 numbered first, later dates appended, ISO weekdays.
WITH days AS (SELECT DISTINCT CAST(rated_at AS DATE) AS dt FROM ratings WHERE rated_at IS NOT NULL),
ex AS (SELECT row_number() OVER (ORDER BY dt) AS dim_date_id, dt FROM days WHERE dt < DATE '2020-01-01'),
nw AS (SELECT dt FROM days WHERE dt NOT IN (SELECT dt FROM ex)),
k AS (
  SELECT dim_date_id, dt FROM ex
  UNION ALL
  SELECT (SELECT coalesce(max(dim_date_id), 0) FROM ex) + row_number() OVER (ORDER BY dt), dt FROM nw
)
SELECT dim_date_id, dt AS "timestamp", CAST(year(dt) AS BIGINT) AS year, CAST(month(dt) AS BIGINT) AS month,
       CAST(day(dt) AS BIGINT) AS day, CAST(isodow(dt) AS BIGINT) AS day_of_week,
       dayname(dt) AS day_string, monthname(dt) AS month_string
FROM k
