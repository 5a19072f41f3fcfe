-- Top ten movies by training effect at penalty 0 (desc), lower id on ties.
-- uses: splits
-- uses: effects train 0 e
titles AS (SELECT DISTINCT movie_id, title FROM dev),
d AS (SELECT m.movie_id, m.n, m.effect, t.title FROM e_movie m LEFT JOIN titles t ON m.movie_id = t.movie_id),
r AS (SELECT row_number() OVER (ORDER BY round(effect, 9) DESC, movie_id) AS rank, * FROM d)
SELECT rank, movie_id, title, effect FROM r WHERE rank <= 10
