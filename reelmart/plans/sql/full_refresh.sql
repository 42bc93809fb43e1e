-- Rows of the seven published tables of the as-written star.
WITH dim_tags AS (SELECT row_number() OVER (ORDER BY tags ASC NULLS LAST) AS dim_tags_id FROM (SELECT DISTINCT tags FROM tags)),
dim_date AS (
  SELECT row_number() OVER (ORDER BY dt ASC NULLS LAST) AS dim_date_id, dt
  FROM (SELECT DISTINCT CAST(rated_at AS DATE) AS dt FROM ratings)
),
dim_time AS (
  SELECT row_number() OVER (ORDER BY tod ASC NULLS LAST) AS dim_time_id, tod
  FROM (SELECT DISTINCT epoch_us(rated_at) - epoch_us(date_trunc('day', rated_at)) AS tod FROM ratings)
),
dim_genres AS (SELECT row_number() OVER (ORDER BY name ASC NULLS LAST) AS dim_genres_id FROM (SELECT DISTINCT name FROM genres)),
dim_users AS (SELECT u.id AS dim_user_id FROM users u JOIN occupations o ON u.occupation_id = o.id),
fact AS (
  SELECT r.id
  FROM ratings r
  JOIN dim_users du ON r.user_id = du.dim_user_id
  JOIN dim_date dd ON CAST(r.rated_at AS DATE) = dd.dt
  JOIN dim_time dti ON epoch_us(r.rated_at) - epoch_us(date_trunc('day', r.rated_at)) = dti.tod
  JOIN movie_genres gm ON r.movie_id = gm.movie_id
  JOIN dim_genres dg ON gm.genre_id = dg.dim_genres_id
  JOIN tags t ON r.id = t.movie_id
  JOIN dim_tags dt ON t.id = dt.dim_tags_id
)
SELECT 'dim_users' AS table_name, (SELECT count(*) FROM dim_users) AS row_count
UNION ALL SELECT 'dim_movies', (SELECT count(*) FROM (SELECT DISTINCT id, title, release_year FROM movies))
UNION ALL SELECT 'dim_tags', (SELECT count(*) FROM dim_tags)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'dim_genres', (SELECT count(*) FROM dim_genres)
UNION ALL SELECT 'fact_ratings', (SELECT count(*) FROM fact)
