-- uses: source_cells
SELECT table_name, batch_date, 'unique' AS check_name, column_name,
       count(*) AS checked_rows, count(*) - count(DISTINCT [cell]) AS violations, violations = 0 AS passed
FROM source_cells
WHERE column_name = rtrim(table_name, 's') || '_id'
GROUP BY table_name, batch_date, column_name
