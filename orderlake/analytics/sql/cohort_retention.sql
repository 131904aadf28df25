-- uses: sales
WITH members AS (
    SELECT customer_id, min(order_week) AS cohort_week, count(*) OVER (PARTITION BY min(order_week)) AS cohort_size
    FROM sales GROUP BY customer_id
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(exact_total)::DOUBLE AS revenue
FROM sales JOIN members USING (customer_id)
WHERE order_week IS NOT NULL
GROUP BY cohort_week, order_week, cohort_size
