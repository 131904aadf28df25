-- uses: sales, order_calendar
WITH standings AS (
    SELECT sales_day, bool_or(sales_day - order_day < 7) AS active, bool_or(sales_day - order_day >= 7) AS known,
           bool_or(sales_day - order_day BETWEEN 7 AND 13) AS was_active
    FROM order_calendar LEFT JOIN sales ON order_day <= sales_day
    GROUP BY sales_day, customer_id
)
SELECT sales_day, count(*) FILTER (active) AS active_customers, count(*) FILTER (active AND NOT known) AS new_customers,
       count(*) FILTER (active AND was_active) AS retained_customers,
       count(*) FILTER (active AND known AND NOT was_active) AS returning_customers,
       count(*) FILTER (was_active AND NOT active) AS lapsed_customers
FROM standings
GROUP BY ALL
