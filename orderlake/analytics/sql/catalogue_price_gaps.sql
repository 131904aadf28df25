-- uses: sales, clean_products
WITH compared AS (
    SELECT s.product_id, s.unit_price - p.unit_price AS excess, (quantity * abs(excess))::DECIMAL(38, 6) AS gap
    FROM (FROM sales WHERE unit_price IS NOT NULL AND order_day IS NOT NULL) s
    ASOF JOIN (FROM clean_products WHERE unit_price IS NOT NULL) p
      ON s.product_id = p.product_id AND s.order_day >= p.batch_date
)
SELECT product_id, count(*) AS compared_rows,
       count(*) FILTER (excess < 0) AS below_list_rows, count(*) FILTER (excess > 0) AS above_list_rows,
       sum(if(excess < 0, gap, 0))::DOUBLE AS discount_amount, sum(if(excess > 0, gap, 0))::DOUBLE AS overcharge_amount
FROM compared
GROUP BY ALL
