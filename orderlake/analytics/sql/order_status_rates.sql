-- uses: current_facts
SELECT category, city, count(*) FILTER (status = 'COMPLETED') AS completed_orders,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (status = 'UNKNOWN') AS unknown_orders,
       cancelled_orders / nullif(completed_orders + cancelled_orders, 0) AS cancellation_rate,
       sum(if(status = 'CANCELLED', exact_total, 0))::DOUBLE AS cancelled_amount,
       sum(if(status = 'UNKNOWN', exact_total, 0))::DOUBLE AS unknown_amount
FROM current_facts
GROUP BY category, city
