-- uses: sales
SELECT order_date, category, b.batch_date, (b.batch_date - order_day)::INT AS days_late,
       sum(if(s.batch_date = b.batch_date, exact_total, 0))::DOUBLE AS added_revenue,
       sum(exact_total)::DOUBLE AS revenue_to_date, count(DISTINCT order_id) AS orders_to_date
FROM (SELECT DISTINCT order_date, category, batch_date FROM sales) b JOIN sales s USING (order_date, category)
WHERE s.batch_date <= b.batch_date
GROUP BY ALL
