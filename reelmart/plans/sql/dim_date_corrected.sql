-- Date dimension with ISO weekdays (Monday = 1) and their names.
WITH d AS (SELECT DISTINCT CAST(rated_at AS DATE) AS dt FROM ratings)
SELECT row_number() OVER (ORDER BY dt ASC NULLS LAST) AS dim_date_id,
       dt AS "timestamp",
       CAST(year(dt) AS BIGINT) AS year,
       CAST(month(dt) AS BIGINT) AS month,
       CAST(day(dt) AS BIGINT) AS day,
       CAST(isodow(dt) AS BIGINT) AS day_of_week,
       dayname(dt) AS day_string,
       monthname(dt) AS month_string
FROM d
