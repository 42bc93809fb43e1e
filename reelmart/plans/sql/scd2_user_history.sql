-- Type 2 user history: a version starts where the tracked attributes change.
WITH ev0 AS (
  SELECT DISTINCT id AS user_id, age, gender, occupation_id, zip_code, TIMESTAMP '2015-01-01 00:00:00' AS t FROM users
  UNION
  SELECT DISTINCT user_id, age, gender, occupation_id, zip_code, updated_at AS t FROM user_updates
),
ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, t
      ORDER BY occupation_id DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, zip_code DESC NULLS LAST
    ) AS rn FROM ev0
  ) WHERE rn = 1
),
ch AS (
  SELECT *, lag(age) OVER w AS pa, lag(gender) OVER w AS pg, lag(occupation_id) OVER w AS po,
         lag(zip_code) OVER w AS pz, lag(t) OVER w AS pt
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY t)
),
v AS (
  SELECT * FROM ch
  WHERE pt IS NULL OR age IS DISTINCT FROM pa OR gender IS DISTINCT FROM pg
     OR occupation_id IS DISTINCT FROM po OR zip_code IS DISTINCT FROM pz
)
SELECT user_id, age, gender, occupation_id, zip_code, t AS valid_from,
       lead(t) OVER (PARTITION BY user_id ORDER BY t) AS valid_to,
       lead(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL AS is_current
FROM v
