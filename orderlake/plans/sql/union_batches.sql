-- uses: csv_batch_scan
SELECT * FROM landing_orders
UNION ALL BY NAME
SELECT * EXCLUDE (shape, corrupt_record) FROM csv_batch_scan WHERE corrupt_record IS NULL
