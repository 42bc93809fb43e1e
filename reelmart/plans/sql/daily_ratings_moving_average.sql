-- Daily rating volume and mean with a trailing seven-calendar-day mean.
WITH d AS (
  SELECT CAST(rated_at AS DATE) AS date, count(*) AS rating_count, sum(rating) AS s, count(rating) AS c
  FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
)
SELECT a.date, a.rating_count,
       CASE WHEN a.c > 0 THEN a.s / a.c END AS avg_rating,
       (SELECT CASE WHEN sum(b.c) > 0 THEN sum(b.s) / sum(b.c) END
        FROM d b WHERE b.date BETWEEN a.date - 6 AND a.date) AS avg_7d
FROM d a
