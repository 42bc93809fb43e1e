-- Quartiles and median per genre: the rating at rank ceil(q * n).
WITH mg AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id WHERE gm.movie_id IS NOT NULL
),
x AS (
  SELECT mg.genre, r.rating FROM ratings r JOIN mg ON r.movie_id = mg.movie_id WHERE r.rating IS NOT NULL
),
ranked AS (
  SELECT genre, rating,
         row_number() OVER (PARTITION BY genre ORDER BY rating) AS rk,
         count(*) OVER (PARTITION BY genre) AS n
  FROM x
)
SELECT genre,
       max(CASE WHEN rk = ceil(0.25 * n) THEN rating END) AS p25,
       max(CASE WHEN rk = ceil(0.5 * n) THEN rating END) AS p50,
       max(CASE WHEN rk = ceil(0.75 * n) THEN rating END) AS p75,
       max(n) AS rating_count
FROM ranked GROUP BY genre
