-- Corrected fact: one row per distinct rating with a known user and a rating time.
WITH kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL
    AND r.user_id IN (SELECT u.id FROM users u JOIN occupations o ON u.occupation_id = o.id)
),
dim_date AS (
  SELECT row_number() OVER (ORDER BY dt ASC NULLS LAST) AS dim_date_id, dt
  FROM (SELECT DISTINCT CAST(rated_at AS DATE) AS dt FROM ratings)
),
dim_time AS (
  SELECT row_number() OVER (ORDER BY tod ASC NULLS LAST) AS dim_time_id, tod
  FROM (SELECT DISTINCT epoch_us(rated_at) - epoch_us(date_trunc('day', rated_at)) AS tod FROM ratings)
)
SELECT k.id AS fact_rating_id, k.rating, k.user_id AS dim_user_id, k.movie_id AS dim_movie_id,
       dti.dim_time_id, dd.dim_date_id
FROM kept k
JOIN dim_date dd ON CAST(k.rated_at AS DATE) = dd.dt
JOIN dim_time dti ON epoch_us(k.rated_at) - epoch_us(date_trunc('day', k.rated_at)) = dti.tod
