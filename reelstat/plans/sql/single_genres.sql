-- Individual genres behind the combinations, with their movie counts.
-- uses: splits
pieces AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM dev WHERE genres IS NOT NULL
)
SELECT genre, count(DISTINCT movie_id) AS n_movies FROM pieces WHERE genre <> '' GROUP BY genre
