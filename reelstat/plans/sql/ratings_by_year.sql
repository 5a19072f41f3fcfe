-- Mean rating, count and half-star share per UTC year of rating.
-- uses: splits
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year, count(*) AS n, avg(rating) AS mean_rating,
       avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_star_share
FROM dev GROUP BY 1
