-- Ratings per movie in the development set.
-- uses: splits
SELECT movie_id, count(*) AS n FROM dev GROUP BY movie_id
