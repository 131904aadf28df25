-- What the compacted table holds; its number of files depends on their size.
-- uses: facts
SELECT order_week, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT batch_date) AS source_batches, sum(exact_total)::DOUBLE AS amount,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM facts
GROUP BY ALL
