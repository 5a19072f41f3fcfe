-- Every catalogue line parsed into id, title and genres.
-- uses: movie_lines
SELECT file_name, line_no, movie_id, title, genres FROM ml_parsed
