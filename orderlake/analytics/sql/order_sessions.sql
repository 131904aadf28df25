-- uses: current_facts
WITH marked AS (
    SELECT *, if(order_ts <= lag(order_ts) OVER in_time + INTERVAL 30 MINUTE, 0, 1) AS starts
    FROM current_facts WHERE order_ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_ts)
), numbered AS (
    SELECT *, (sum(starts) OVER (PARTITION BY customer_id ORDER BY order_ts))::BIGINT AS session_no FROM marked
)
SELECT customer_id, session_no, min(order_ts) AS session_start, max(order_ts) AS session_end,
       count(*) AS total_orders, count(DISTINCT product_id) AS products,
       sum(if(status = 'COMPLETED', exact_total, 0))::DOUBLE AS completed_revenue
FROM numbered
GROUP BY ALL
