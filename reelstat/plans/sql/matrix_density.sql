-- Ratings against the size of the user by movie matrix.
-- uses: splits
SELECT count(*) AS n_ratings,
       count(DISTINCT user_id) * count(DISTINCT movie_id) AS n_cells,
       count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id)) AS density
FROM dev
