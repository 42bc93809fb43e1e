-- User dimension: one row per users row with a known occupation, age banded.
SELECT u.id AS dim_user_id,
       u.gender,
       u.zip_code,
       CASE WHEN u.age < 18 THEN 'Under 18'
            WHEN u.age BETWEEN 18 AND 24 THEN '18-24'
            WHEN u.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN u.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN u.age BETWEEN 45 AND 54 THEN '45-54'
            WHEN u.age >= 55 THEN '55+'
            ELSE 'Unknown' END AS age_group,
       o.name AS occupation
FROM users u
JOIN occupations o ON u.occupation_id = o.id
