-- uses: sales
WITH spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, order_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM sales WHERE order_ts IS NOT NULL AND category IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, category,
       count(*) AS sale_rows, sum(exact_units)::DOUBLE AS units, sum(exact_total)::DOUBLE AS revenue
FROM spread
GROUP BY ALL
