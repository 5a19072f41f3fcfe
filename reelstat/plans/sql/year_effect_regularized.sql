-- year effects fitted on training at penalty 5.
-- uses: splits
-- uses: effects train 5 e
SELECT year, effect, n FROM e_year
