-- uses: facts
SELECT order_id, count(*) AS deliveries, min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
       arg_min(status, batch_date) AS first_status, arg_max(status, batch_date) AS last_status,
       sum(earned)::DOUBLE AS counted_revenue, last(earned ORDER BY batch_date)::DOUBLE AS current_revenue,
       (sum(earned) - last(earned ORDER BY batch_date))::DOUBLE AS overstated_revenue
FROM (SELECT *, if(status = 'COMPLETED', exact_total, 0) AS earned FROM facts)
GROUP BY order_id
HAVING count(*) > 1
