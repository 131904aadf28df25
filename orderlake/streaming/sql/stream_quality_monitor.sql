-- uses: typed_orders
WITH faults AS (
    SELECT batch_date, order_id || customer_id || product_id IS NULL AS keyless, (quantity >= 1) IS NOT TRUE AS too_few,
           status = 'UNKNOWN' AS unclear, bad_time OR bad_price AS unreadable
    FROM typed_orders
)
SELECT batch_date, count(*) AS rows_seen, count(*) FILTER (keyless) AS missing_keys,
       count(*) FILTER (too_few) AS bad_quantities, count(*) FILTER (unclear) AS unknown_statuses,
       count(*) FILTER (unreadable) AS unreadable_values,
       count(*) FILTER (keyless OR too_few OR unclear OR unreadable) AS faulty_rows,
       4 * faulty_rows > rows_seen AS alert
FROM faults
GROUP BY batch_date
