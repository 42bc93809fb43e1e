-- Staged text values longer than their declared length in code points.
SELECT 'users' AS table_name, 'gender' AS column_name, id, CAST(length(gender) AS BIGINT) AS length FROM users WHERE length(gender) > 1
UNION ALL SELECT 'users', 'zip_code', id, length(zip_code) FROM users WHERE length(zip_code) > 25
UNION ALL SELECT 'movies', 'title', id, length(title) FROM movies WHERE length(title) > 255
UNION ALL SELECT 'movies', 'release_year', id, length(release_year) FROM movies WHERE length(release_year) > 4
UNION ALL SELECT 'tags', 'tags', id, length(tags) FROM tags WHERE length(tags) > 4000
