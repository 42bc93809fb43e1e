-- Ratings rows with at least one problem, problems in a fixed order.
SELECT id, user_id, movie_id, problems FROM (
  SELECT r.id, r.user_id, r.movie_id,
         list_filter([
           CASE WHEN r.rating IS NULL THEN 'rating_null' END,
           CASE WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END,
           CASE WHEN r.rated_at IS NULL THEN 'rated_at_null' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id) THEN 'user_unknown' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.id = r.movie_id) THEN 'movie_unknown' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM ratings r
) WHERE len(problems) > 0
