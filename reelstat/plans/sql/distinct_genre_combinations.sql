-- Distinct whole genres strings of the development set, NULL counted once.
-- uses: splits
SELECT count(*) AS n FROM (SELECT DISTINCT genres FROM dev)
