-- The ten most-rated movies of each day, ties to the lower movie id.
WITH c AS (
  SELECT CAST(rated_at AS DATE) AS date, movie_id, count(*) AS rating_count
  FROM ratings WHERE rated_at IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2
)
SELECT date, rank, movie_id, rating_count FROM (
  SELECT date, row_number() OVER (PARTITION BY date ORDER BY rating_count DESC, movie_id) AS rank, movie_id, rating_count FROM c
) WHERE rank <= 10
