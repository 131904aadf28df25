-- uses: sales
WITH earners AS (
    SELECT product_id, sum(exact_total) AS earned FROM sales WHERE product_id IS NOT NULL GROUP BY ALL HAVING earned > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank,
           sum(earned) OVER best_first AS so_far, sum(earned) OVER () AS total
    FROM earners WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, sales_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A' WHEN (so_far - earned) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
