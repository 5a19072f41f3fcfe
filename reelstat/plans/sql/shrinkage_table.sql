-- Each training movie's effect before and after shrinkage at penalty 3.
-- uses: splits
SELECT movie_id,
       (sum(rating) - count(*) * (SELECT mu FROM train_mu)) / count(*) AS original,
       (sum(rating) - count(*) * (SELECT mu FROM train_mu)) / (count(*) + 3) AS regularized,
       count(*) AS n, sqrt(count(*)) AS sqrt_n
FROM train GROUP BY movie_id
