-- Active users per month since the cohort's first-rating month.
WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month
  FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, datediff('month', c.cohort_month, m.month) AS months_since,
       count(*) AS active_users, sz.cohort_size
FROM m JOIN c USING (user_id) JOIN sz USING (cohort_month)
GROUP BY c.cohort_month, months_since, sz.cohort_size
