-- uses: raw_batches
WITH days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM raw_batches
), volumes AS (
    SELECT table_name, batch_date, coalesce(raw_rows, 0) AS row_count,
           (SELECT median(b.raw_rows) FROM raw_batches b
            WHERE b.table_name = d.table_name AND d.batch_date - b.batch_date BETWEEN 1 AND 7) AS baseline
    FROM (SELECT *, unnest(['orders', 'customers', 'products']) AS table_name FROM days) d
    LEFT JOIN raw_batches USING (table_name, batch_date)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN baseline IS NULL THEN 'no_baseline'
               WHEN 2 * row_count < baseline THEN 'low' WHEN row_count > 2 * baseline THEN 'high'
               ELSE 'ok' END AS verdict
FROM volumes
