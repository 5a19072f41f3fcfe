-- Catalogue lines without a usable id.
-- uses: movie_lines
SELECT file_name, line_no, line,
       CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'empty' ELSE 'bad_id' END AS reason
FROM ml_parsed WHERE movie_id IS NULL
