-- Star ratings of the four modelling sets.
-- uses: splits
sets AS (SELECT split, rating FROM vsplit UNION ALL SELECT split, rating FROM tsplit)
SELECT split AS set_name, rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM sets GROUP BY split, rating
