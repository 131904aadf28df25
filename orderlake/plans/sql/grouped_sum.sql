-- uses: facts
SELECT product_id, status, sum(exact_total)::DOUBLE AS amount, sum(exact_units)::DOUBLE AS units
FROM facts
GROUP BY ALL
