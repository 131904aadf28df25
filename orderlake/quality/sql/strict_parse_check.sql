-- uses: typed_orders
SELECT batch_date, count(*) FILTER (valid) AS checked_rows,
       count(*) FILTER (valid AND bad_time) AS bad_timestamps, count(*) FILTER (valid AND bad_price) AS bad_prices,
       min(row_seq) FILTER (valid AND (bad_time OR bad_price)) AS first_bad_row_seq,
       bad_timestamps + bad_prices = 0 AS passed
FROM typed_orders
GROUP BY batch_date
