-- uses: sales, clean_products
WITH observed AS (
    SELECT p.category, p.product_id, p.unit_price, ln(p.unit_price) AS x, ln(sum(exact_units)) AS y
    FROM sales s JOIN clean_products p ON p.product_id = s.product_id AND p.batch_date = s.order_day
    WHERE p.category IS NOT NULL AND p.unit_price > 0
    GROUP BY p.category, p.product_id, p.unit_price, order_day
), centred AS (
    SELECT category, product_id, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy,
           count(DISTINCT unit_price) OVER own > 1 AS repriced
    FROM observed WINDOW own AS (PARTITION BY category, product_id)
)
SELECT category, count(*) AS observations, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (repriced) AS repriced_products,
       if(bool_or(repriced), sum(dx * dy) / nullif(sum(dx * dx), 0), NULL) AS elasticity
FROM centred
GROUP BY category
