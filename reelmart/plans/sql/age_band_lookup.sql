-- Raw ages banded by the lookup: the band with the greatest lowest-age not above the age.
WITH b AS (SELECT id AS low, lead(id) OVER (ORDER BY id) AS next, name FROM age_bands)
SELECT u.id AS user_id, u.age, coalesce(b.name, 'Unknown') AS age_group
FROM users u LEFT JOIN b ON u.age >= b.low AND (b.next IS NULL OR u.age < b.next)
