-- uses: sales
SELECT product_id, product_name, category,
       sum(exact_total)::DOUBLE AS total_revenue, sum(exact_units)::DOUBLE AS total_units_sold
FROM sales
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
