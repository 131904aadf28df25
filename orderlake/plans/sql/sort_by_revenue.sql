-- uses: grouped_sum
SELECT * FROM grouped_sum ORDER BY amount DESC, product_id NULLS LAST, status
