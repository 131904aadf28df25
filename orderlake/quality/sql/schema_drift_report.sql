-- uses: split_file_lines
WITH layouts AS (
    SELECT batch_date, column_name, min(place)::INT AS place
    FROM (SELECT batch_date, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
          FROM split_file_lines WHERE record_no = 0)
    GROUP BY ALL
), drops AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS previous_batch_date
    FROM layouts GROUP BY batch_date
)
SELECT d.batch_date, c.column_name, previous_batch_date,
       CASE WHEN earlier.place IS NULL THEN 'added' WHEN later.place IS NULL THEN 'removed' ELSE 'moved' END AS change,
       earlier.place AS old_position, later.place AS new_position
FROM drops d
JOIN (SELECT DISTINCT column_name FROM layouts) c ON c.column_name <> '' AND previous_batch_date IS NOT NULL
LEFT JOIN layouts earlier ON earlier.batch_date = previous_batch_date AND earlier.column_name = c.column_name
LEFT JOIN layouts later ON later.batch_date = d.batch_date AND later.column_name = c.column_name
WHERE earlier.place IS DISTINCT FROM later.place
