-- Movie dimension with sorted genre-name and tag-text lists.
WITH m AS (SELECT DISTINCT id, title, release_year FROM movies),
r AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id),
mg AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id WHERE gm.movie_id IS NOT NULL
),
gl AS (SELECT movie_id, list_sort(list(genre)) AS genres FROM mg GROUP BY 1),
tl AS (
  SELECT movie_id, list_sort(list(tags)) AS tags
  FROM (SELECT DISTINCT movie_id, tags FROM tags WHERE tags IS NOT NULL AND movie_id IS NOT NULL) GROUP BY 1
)
SELECT m.id AS dim_movie_id, m.title, m.release_year, r.avg_rating,
       coalesce(gl.genres, []::VARCHAR[]) AS genres, coalesce(tl.tags, []::VARCHAR[]) AS tags
FROM m
LEFT JOIN r ON m.id = r.movie_id
LEFT JOIN gl ON m.id = gl.movie_id
LEFT JOIN tl ON m.id = tl.movie_id
