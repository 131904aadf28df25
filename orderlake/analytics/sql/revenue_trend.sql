-- uses: sales, order_calendar
WITH daily AS (
    SELECT sales_day, category, sum(exact_total) AS earned
    FROM sales JOIN order_calendar ON order_day = sales_day
    WHERE category IS NOT NULL GROUP BY ALL
), series AS (
    SELECT c.sales_day, category, sum(if(c.sales_day = daily.sales_day, earned, 0)) AS earned
    FROM order_calendar c, daily GROUP BY ALL
)
SELECT sales_day, category, earned::DOUBLE AS revenue,
       avg(earned) OVER (PARTITION BY category ORDER BY sales_day ROWS 6 PRECEDING) AS average_7d,
       (sum(earned) OVER (PARTITION BY category, date_trunc('month', sales_day) ORDER BY sales_day))::DOUBLE
           AS month_to_date,
       (lag(earned, 7) OVER (PARTITION BY category ORDER BY sales_day))::DOUBLE AS revenue_week_before
FROM series
