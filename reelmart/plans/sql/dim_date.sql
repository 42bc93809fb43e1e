-- Date dimension with the as-written labelling: Sunday is day 1 and named 'Monday'.
WITH d AS (SELECT DISTINCT CAST(rated_at AS DATE) AS dt FROM ratings)
SELECT row_number() OVER (ORDER BY dt ASC NULLS LAST) AS dim_date_id,
       dt AS "timestamp",
       CAST(year(dt) AS BIGINT) AS year,
       CAST(month(dt) AS BIGINT) AS month,
       CAST(day(dt) AS BIGINT) AS day,
       CAST(dayofweek(dt) + 1 AS BIGINT) AS day_of_week,
       CASE dayofweek(dt) + 1
            WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
            WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday'
            WHEN 7 THEN 'Sunday' END AS day_string,
       monthname(dt) AS month_string
FROM d
