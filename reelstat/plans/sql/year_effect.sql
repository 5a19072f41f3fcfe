-- year effects fitted on training at penalty 0.
-- uses: splits
-- uses: effects train 0 e
SELECT year, effect, n FROM e_year
