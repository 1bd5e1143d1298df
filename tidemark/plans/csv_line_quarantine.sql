-- Every delivered CSV line classified against its file's expected width.
WITH t AS (
    SELECT file_path, line_number, regexp_replace(line, '\r$', '') AS text,
           CASE WHEN contains(file_path, '_Summary_') THEN 6 WHEN contains(file_path, '_OrderEvents_') THEN 10 END AS width,
           contains(file_path, '_Summary_') AND line_number = 1 AS is_header
    FROM feed_lines
), c AS (
    SELECT *, CASE WHEN regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
                   THEN len(string_split(regexp_replace(text, '"([^"]|"")*"', '', 'g'), ',')) END AS fields
    FROM t
)
SELECT file_path, line_number,
       CASE WHEN text = '' THEN 0 ELSE fields END AS field_count,
       CASE WHEN text = '' THEN 'blank'
            WHEN is_header THEN 'header'
            WHEN fields IS NULL THEN 'malformed'
            WHEN fields = width THEN 'ok'
            WHEN fields < width THEN 'short'
            ELSE 'long' END AS status
FROM c
