-- uses: sales, clean_customers
SELECT customer_id, email, c.city, if(count(order_id) = 0, 'never_bought', 'lapsed') AS state,
       max(order_date) AS last_order_date, coalesce(sum(exact_total), 0)::DOUBLE AS lifetime_revenue
FROM clean_customers c LEFT JOIN sales USING (customer_id)
WHERE customer_id IS NOT NULL AND c.batch_date = (SELECT max(batch_date) FROM landing_customers)
GROUP BY customer_id, email, c.city
HAVING count(*) FILTER (order_day > c.batch_date - 14) = 0
