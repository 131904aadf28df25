-- uses: clean_orders
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, product_id,
       (epoch_us(order_ts) - lag(epoch_us(order_ts)) OVER alike) / 1e6 AS gap_seconds, line_total
FROM (SELECT * FROM clean_orders QUALIFY batch_date = min(batch_date) OVER (PARTITION BY order_id))
WHERE product_id IS NOT NULL AND order_ts IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, product_id, quantity ORDER BY order_ts, order_id)
QUALIFY gap_seconds <= 60
