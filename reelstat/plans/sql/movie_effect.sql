-- movie effects fitted on training at penalty 0.
-- uses: splits
-- uses: effects train 0 e
SELECT movie_id, effect, n FROM e_movie
