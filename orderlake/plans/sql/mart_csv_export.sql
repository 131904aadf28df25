-- uses: customer_lifetime_value
SELECT row_number() OVER (ORDER BY lifetime_revenue DESC, customer_id, customer_name, city) AS position, *
FROM customer_lifetime_value
