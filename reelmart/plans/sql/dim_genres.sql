-- Genre dimension: distinct names numbered in code point order.
SELECT row_number() OVER (ORDER BY genre ASC NULLS LAST) AS dim_genres_id, genre
FROM (SELECT DISTINCT name AS genre FROM genres)
