-- Non-NULL child values that match no parent id, per declared reference.
SELECT 'users.occupation_id' AS child_column, occupation_id AS value, count(*) AS row_count
FROM users WHERE occupation_id IS NOT NULL AND occupation_id NOT IN (SELECT id FROM occupations) GROUP BY 2
UNION ALL SELECT 'movie_genres.movie_id', movie_id, count(*)
FROM movie_genres WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM movies) GROUP BY 2
UNION ALL SELECT 'movie_genres.genre_id', genre_id, count(*)
FROM movie_genres WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT id FROM genres) GROUP BY 2
UNION ALL SELECT 'ratings.user_id', user_id, count(*)
FROM ratings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) GROUP BY 2
UNION ALL SELECT 'ratings.movie_id', movie_id, count(*)
FROM ratings WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM movies) GROUP BY 2
