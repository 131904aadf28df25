-- uses: clean_customers
WITH starts AS (
    SELECT * FROM clean_customers
    WHERE customer_id IS NOT NULL
    QUALIFY [customer_name, email, city] IS DISTINCT FROM
            lag([customer_name, email, city]) OVER (PARTITION BY customer_id ORDER BY batch_date)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version, customer_name, email, city, batch_date AS valid_from,
       lead(batch_date) OVER in_time AS valid_to, lead(batch_date) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY batch_date)
