-- Distinct movie id and title pairs of the development set.
-- uses: splits
SELECT DISTINCT movie_id, title FROM dev
