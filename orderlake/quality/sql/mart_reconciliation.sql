-- uses: sales, clean_products
WITH fates AS (
    SELECT s.batch_date, exact_total,
           unnest(['daily_sales_summary', 'customer_lifetime_value', 'top_products']) AS mart,
           unnest([s.category, customer_name || city, s.product_id || s.product_name || s.category])
               IS NOT NULL AS kept,
           unnest([p.batch_date IS NOT NULL, city IS NOT NULL, p.batch_date IS NOT NULL]) AS found
    FROM sales s
    LEFT JOIN clean_products p ON p.batch_date = s.batch_date AND p.product_id IS NOT DISTINCT FROM s.product_id
)
SELECT mart, batch_date, sum(exact_total)::DOUBLE AS fact_revenue,
       sum(if(kept, exact_total, 0))::DOUBLE AS mart_revenue,
       sum(if(NOT kept AND NOT found, exact_total, 0))::DOUBLE AS unmatched_revenue,
       sum(if(NOT kept AND found, exact_total, 0))::DOUBLE AS null_attribute_revenue,
       count(*) FILTER (NOT kept) AS dropped_rows
FROM fates
GROUP BY ALL
