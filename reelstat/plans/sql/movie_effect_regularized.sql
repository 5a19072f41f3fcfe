-- movie effects fitted on training at penalty 3.
-- uses: splits
-- uses: effects train 3 e
SELECT movie_id, effect, n FROM e_movie
