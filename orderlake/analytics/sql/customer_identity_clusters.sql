-- uses: clean_customers, sales
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, nullif(email, '') AS email FROM clean_customers WHERE customer_id IS NOT NULL
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN addresses a ON a.customer_id = reach.other JOIN addresses b ON b.email = a.email
), spend AS (
    SELECT customer_id AS other, sum(exact_total) AS spent FROM sales GROUP BY ALL
)
SELECT customer_id, min(other) AS identity_id, count(*) AS accounts, coalesce(sum(spent), 0)::DOUBLE AS identity_revenue
FROM reach LEFT JOIN spend USING (other)
GROUP BY ALL
