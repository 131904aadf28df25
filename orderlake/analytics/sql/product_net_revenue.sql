-- uses: returned_orders, current_facts
WITH movements(product_id, sold, earned, returned, refunded) AS (
    SELECT product_id, exact_units, exact_total, 0, 0
    FROM current_facts WHERE status = 'COMPLETED' AND product_id IS NOT NULL
    UNION ALL
    SELECT product_id, 0, 0, returned_units::DECIMAL(38, 6), coalesce(refund, 0)::DECIMAL(38, 6) FROM returned_orders
)
SELECT product_id, sum(sold)::DOUBLE AS sold_units, sum(earned)::DOUBLE AS gross_revenue,
       sum(returned)::DOUBLE AS returned_units, sum(refunded)::DOUBLE AS refunds,
       sum(earned - refunded)::DOUBLE AS net_revenue, returned_units / nullif(sold_units, 0) AS return_rate
FROM movements
GROUP BY product_id
