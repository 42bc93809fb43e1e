-- Ids held by more than one row, and NULL ids, per table.
SELECT 'age_bands' AS table_name, id, count(*) AS row_count FROM age_bands GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'occupations', id, count(*) FROM occupations GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'users', id, count(*) FROM users GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'movies', id, count(*) FROM movies GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'genres', id, count(*) FROM genres GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'movie_genres', id, count(*) FROM movie_genres GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'tags', id, count(*) FROM tags GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'ratings', id, count(*) FROM ratings GROUP BY id HAVING count(*) > 1 OR id IS NULL
