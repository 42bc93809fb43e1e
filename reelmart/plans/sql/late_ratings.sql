-- Ratings more than a day older than the latest rating of any smaller id that was sent only once.
WITH d AS (SELECT DISTINCT * FROM ratings),
p AS (SELECT id, CASE WHEN count(*) = 1 THEN max(rated_at) END AS m FROM d GROUP BY id),
h AS (SELECT id, max(m) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM p)
SELECT d.id, d.rated_at, h.high_water,
       (epoch_us(h.high_water) - epoch_us(d.rated_at)) // 1000000 AS lateness_seconds
FROM d JOIN h USING (id)
WHERE epoch_us(h.high_water) - epoch_us(d.rated_at) > 86400000000
