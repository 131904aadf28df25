-- uses: sales
WITH gaps AS (
    SELECT customer_id, product_id,
           order_day - lag(order_day) OVER (PARTITION BY customer_id, product_id ORDER BY order_day) AS gap
    FROM sales WHERE product_id || order_date IS NOT NULL GROUP BY customer_id, product_id, order_day
)
SELECT product_id, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS gap_count, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days
FROM gaps
GROUP BY ALL
