-- uses: source_cells
WITH records AS (
    SELECT table_name, batch_date, record_id, row_seq, list(cell ORDER BY column_name) AS cells
    FROM source_cells GROUP BY ALL
), counted AS (
    SELECT table_name, batch_date, record_id,
           count(*) AS copies, count(DISTINCT cells) AS variants, min(row_seq) AS first_row_seq
    FROM records GROUP BY ALL
), differing AS (
    SELECT table_name, batch_date, record_id, column_name
    FROM source_cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT counted.*, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
FROM counted JOIN differing USING (table_name, batch_date, record_id)
GROUP BY ALL
