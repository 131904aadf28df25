-- uses: sales
WITH buyers AS (
    SELECT customer_id, min(age)::INT AS recency_days, count(DISTINCT order_id) AS frequency, sum(exact_total) AS spent
    FROM (SELECT *, (SELECT max(batch_date) FROM landing_orders) - order_day AS age FROM sales)
    WHERE age >= 0 GROUP BY ALL
)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
