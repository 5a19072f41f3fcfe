-- genres effects fitted on training at penalty 0.
-- uses: splits
-- uses: effects train 0 e
SELECT genres, effect, n FROM e_genres
