-- Sessions of distinct ratings split where the gap exceeds 30 minutes.
WITH d AS (SELECT DISTINCT * FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(rated_at) OVER w IS NULL
                   OR rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY rated_at, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS rating_count, count(DISTINCT movie_id) AS distinct_movies
FROM s GROUP BY user_id, sid
