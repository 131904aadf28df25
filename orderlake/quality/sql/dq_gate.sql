-- uses: clean_orders, clean_customers
WITH days AS (
    SELECT batch_date FROM landing_orders UNION SELECT batch_date FROM landing_customers
), fact AS (
    SELECT batch_date, [count(*) - count(order_id), count(*) - count(customer_id), count(*) - count(product_id),
                        count(*) - count(DISTINCT [order_id]), count(*) FILTER (quantity <= 0)] AS counts
    FROM clean_orders GROUP BY batch_date
), dimension AS (
    SELECT batch_date, count(*) - count(DISTINCT [customer_id]) AS copies FROM clean_customers GROUP BY batch_date
), checks(place, table_name, check_name, column_name) AS (
    VALUES (1, 'fact_orders', 'not_null', 'order_id'), (2, 'fact_orders', 'not_null', 'customer_id'),
           (3, 'fact_orders', 'not_null', 'product_id'), (4, 'fact_orders', 'unique', 'order_id'),
           (5, 'fact_orders', 'positive', 'quantity'), (6, 'dim_customers', 'unique', 'customer_id')
), results AS (
    SELECT batch_date, table_name, check_name, column_name,
           coalesce(if(place = 6, copies, counts[place]), 0) AS violations
    FROM days LEFT JOIN fact USING (batch_date) LEFT JOIN dimension USING (batch_date), checks
)
SELECT *, violations = 0 AS passed,
       (count(DISTINCT if(violations > 0, table_name || check_name, NULL)) OVER (PARTITION BY batch_date))::INT
           AS failed_checks
FROM results
