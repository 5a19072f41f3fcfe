-- Training movie effects with counts and development titles.
-- uses: splits
-- uses: effects train 0 e
titles AS (SELECT DISTINCT movie_id, title FROM dev)
SELECT m.movie_id, m.n, m.effect, t.title FROM e_movie m LEFT JOIN titles t ON m.movie_id = t.movie_id
