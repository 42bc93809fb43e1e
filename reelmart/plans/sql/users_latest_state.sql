-- Type 1: each user's latest state, same-time ties to the last in attribute order.
WITH ev0 AS (
  SELECT DISTINCT id AS user_id, age, gender, occupation_id, zip_code,
         TIMESTAMP '2015-01-01 00:00:00' AS t, CAST(NULL AS TIMESTAMP) AS updated_at FROM users
  UNION
  SELECT DISTINCT user_id, age, gender, occupation_id, zip_code, updated_at, updated_at FROM user_updates
)
SELECT user_id, age, gender, occupation_id, zip_code, updated_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY t DESC, occupation_id DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
             zip_code DESC NULLS LAST, updated_at DESC NULLS LAST
  ) AS rn FROM ev0
) WHERE rn = 1
