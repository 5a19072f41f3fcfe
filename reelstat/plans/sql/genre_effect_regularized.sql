-- genres effects fitted on training at penalty 5.
-- uses: splits
-- uses: effects train 5 e
SELECT genres, effect, n FROM e_genres
