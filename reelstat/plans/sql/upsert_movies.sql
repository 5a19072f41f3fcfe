-- Catalogue with new movies from the feed; existing movies unchanged.
-- uses: movie_lines
pick AS (
  SELECT movie_id, title, genres,
         row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ml_parsed WHERE movie_id IS NOT NULL
)
SELECT movie_id, title, genres FROM movies
UNION ALL
SELECT movie_id, title, genres FROM pick
WHERE rn = 1 AND movie_id NOT IN (SELECT movie_id FROM movies)
