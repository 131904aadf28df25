-- uses: sales, clean_customers
WITH accounts AS (
    SELECT *, if(regexp_full_match(signup_date, '\d{4}-\d\d-\d\d'), try_cast(signup_date AS DATE), NULL) AS signed_up
    FROM clean_customers WHERE customer_id IS NOT NULL
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY customer_id)
), waits AS (
    SELECT date_trunc('week', signed_up)::DATE AS signup_week, city,
           (SELECT min(order_day) FROM sales s WHERE s.customer_id = a.customer_id AND order_day >= signed_up)
               - signed_up AS wait
    FROM accounts a WHERE signed_up >= (SELECT min(batch_date) FROM landing_orders)
)
SELECT signup_week, city, count(*) AS signups, count(wait) AS converted, count(*) FILTER (wait <= 7) AS converted_7d,
       count(wait) / count(*) AS conversion_rate, avg(wait) AS mean_wait_days
FROM waits
GROUP BY ALL
