-- Rows of the nine published tables of the corrected star.
WITH dim_users AS (SELECT u.id AS dim_user_id FROM users u JOIN occupations o ON u.occupation_id = o.id),
kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL AND r.user_id IN (SELECT dim_user_id FROM dim_users)
),
dim_genres AS (
  SELECT row_number() OVER (ORDER BY name ASC NULLS LAST) AS dim_genres_id, name FROM (SELECT DISTINCT name FROM genres)
),
bmg AS (
  SELECT DISTINCT gm.movie_id, dg.dim_genres_id
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id JOIN dim_genres dg ON g.name = dg.name
  WHERE gm.movie_id IS NOT NULL
),
brt AS (
  SELECT DISTINCT k.id, t.tags
  FROM kept k JOIN tags t ON t.user_id = k.user_id AND t.movie_id = k.movie_id AND t.tags IS NOT NULL
)
SELECT 'dim_users' AS table_name, (SELECT count(*) FROM dim_users) AS row_count
UNION ALL SELECT 'dim_movies', (SELECT count(*) FROM (SELECT DISTINCT id, title, release_year FROM movies))
UNION ALL SELECT 'dim_tags', (SELECT count(*) FROM (SELECT DISTINCT tags FROM tags))
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM (SELECT DISTINCT epoch_us(rated_at) - epoch_us(date_trunc('day', rated_at)) FROM ratings))
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (SELECT DISTINCT CAST(rated_at AS DATE) FROM ratings))
UNION ALL SELECT 'dim_genres', (SELECT count(*) FROM dim_genres)
UNION ALL SELECT 'fact_ratings', (SELECT count(*) FROM kept)
UNION ALL SELECT 'bridge_movie_genres', (SELECT count(*) FROM bmg)
UNION ALL SELECT 'bridge_rating_tags', (SELECT count(*) FROM brt)
