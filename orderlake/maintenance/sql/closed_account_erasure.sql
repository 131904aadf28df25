-- uses: facts, clean_customers
WITH closed AS (
    SELECT customer_id FROM clean_customers
    EXCEPT
    SELECT customer_id FROM clean_customers
    WHERE batch_date IN (SELECT DISTINCT batch_date FROM landing_customers ORDER BY batch_date DESC LIMIT 3)
), stored AS (
    SELECT 'dim_customers' AS table_name, batch_date, customer_id, customer_name, city FROM clean_customers
    UNION ALL BY NAME
    SELECT 'fact_orders' AS table_name, batch_date, customer_id, customer_name, city, exact_total FROM facts
), erased AS (
    SELECT * REPLACE (if(customer_id IN (FROM closed), 'ERASED', customer_name) AS customer_name,
                      if(customer_id IN (FROM closed), 'ERASED', city) AS city)
    FROM stored
)
SELECT table_name, batch_date, city, count(*) AS row_count, count(*) FILTER (customer_name = 'ERASED') AS erased_rows,
       count(DISTINCT customer_id) AS customers, sum(exact_total)::DOUBLE AS amount
FROM erased
GROUP BY ALL
