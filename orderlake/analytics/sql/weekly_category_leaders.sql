-- uses: sales
WITH ranked AS (
    SELECT order_week, category, product_id, sum(exact_total) AS earned,
           (row_number() OVER (PARTITION BY order_week, category ORDER BY earned DESC, product_id))::INT AS sales_rank,
           sum(earned) OVER (PARTITION BY order_week, category) AS total
    FROM sales
    WHERE product_id || category || order_date IS NOT NULL
    GROUP BY order_week, category, product_id
)
SELECT r.order_week, r.category, r.sales_rank, r.product_id, r.earned::DOUBLE AS revenue,
       r.earned::DOUBLE / nullif(r.total, 0)::DOUBLE AS revenue_share, p.sales_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.order_week = r.order_week - 7 AND p.category = r.category AND p.product_id = r.product_id
WHERE r.sales_rank <= 10
