-- Rows and columns of the development and validation sets.
-- uses: splits
SELECT 'dev' AS set_name, count(*) AS n_rows, 6 AS n_cols FROM dev
UNION ALL SELECT 'validation', count(*), 6 FROM validation
