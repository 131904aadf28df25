-- uses: clean_orders
SELECT order_id, batch_date, min(batch_date) OVER same AS first_batch_date, * EXCLUDE (order_id, batch_date)
FROM clean_orders
WINDOW same AS (PARTITION BY order_id)
QUALIFY batch_date = max(batch_date) OVER same
