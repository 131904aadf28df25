-- uses: batch_outcomes, published_facts
SELECT batch_date, outcome,
       (SELECT count(*) FROM landing_orders o WHERE o.batch_date = b.batch_date) AS bronze_orders,
       (SELECT count(*) FROM published_facts f WHERE f.batch_date = b.batch_date) AS fact_rows,
       (SELECT coalesce(sum(exact_total), 0)::DOUBLE FROM published_facts f
        WHERE f.order_day = b.batch_date AND status = 'COMPLETED' AND category IS NOT NULL) AS gold_revenue
FROM batch_outcomes b
