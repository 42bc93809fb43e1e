-- Ratings per one-hour window of rated_at, with mean rating.
SELECT date_trunc('hour', rated_at) AS window_start,
       date_trunc('hour', rated_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2
