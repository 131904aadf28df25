-- uses: clean_orders
SELECT order_id, batch_date, lag(batch_date) OVER in_time AS previous_batch_date,
       lag(status) OVER in_time AS old_status, status AS new_status, earned - lag(earned) OVER in_time AS revenue_change
FROM (SELECT *, if(status = 'COMPLETED', coalesce(line_total, 0), 0) AS earned FROM clean_orders)
WINDOW in_time AS (PARTITION BY order_id ORDER BY batch_date)
QUALIFY old_status <> new_status
