-- uses: published_facts
SELECT stage, product_id, product_name, category,
       sum(exact_total)::DOUBLE AS total_revenue, sum(exact_units)::DOUBLE AS total_units_sold
FROM (SELECT *, unnest(['stopped', 'resumed', 'repeated']) AS stage FROM published_facts)
WHERE status = 'COMPLETED' AND product_id || product_name || category IS NOT NULL
  AND (stage <> 'stopped' OR batch_date < (SELECT max(batch_date) FROM landing_orders))
GROUP BY ALL
