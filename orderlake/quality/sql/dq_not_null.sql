-- uses: source_cells
SELECT table_name, batch_date, 'not_null' AS check_name, column_name,
       count(*) AS checked_rows, count(*) - count(cell) AS violations, violations = 0 AS passed
FROM source_cells
GROUP BY table_name, batch_date, column_name
