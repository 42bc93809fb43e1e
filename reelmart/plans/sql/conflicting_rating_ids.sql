-- Rating ids carried by two or more distinct rows.
WITH v AS (SELECT id, user_id, movie_id, rating, rated_at, count(*) AS copies FROM ratings GROUP BY ALL)
SELECT id, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS row_count,
       min(rated_at) AS min_rated_at, max(rated_at) AS max_rated_at,
       coalesce(list_sort(list_distinct(list(rating) FILTER (WHERE rating IS NOT NULL))), []::BIGINT[]) AS ratings
FROM v GROUP BY id HAVING count(*) >= 2
