-- Movie to genre-key bridge through the genre name.
WITH dim_genres AS (
  SELECT row_number() OVER (ORDER BY name ASC NULLS LAST) AS dim_genres_id, name
  FROM (SELECT DISTINCT name FROM genres)
)
SELECT DISTINCT gm.movie_id AS dim_movie_id, dg.dim_genres_id
FROM movie_genres gm
JOIN genres g ON gm.genre_id = g.id
JOIN dim_genres dg ON g.name = dg.name
WHERE gm.movie_id IS NOT NULL
