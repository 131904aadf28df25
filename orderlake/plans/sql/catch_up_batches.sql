-- uses: batch_outcomes, published_facts
SELECT batch_date,
       CASE WHEN outcome <> 'published' THEN 'refused'
            WHEN isodow(batch_date) = 6 OR batch_date > (SELECT max(batch_date) - 7 FROM landing_orders)
            THEN 'backfilled' ELSE 'kept' END AS action,
       count(order_id) AS fact_rows, sum(if(status = 'COMPLETED', exact_total, 0))::DOUBLE AS completed_revenue
FROM batch_outcomes LEFT JOIN published_facts USING (batch_date)
GROUP BY batch_date, outcome
