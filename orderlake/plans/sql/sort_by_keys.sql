-- uses: grouped_distinct_count
SELECT * FROM grouped_distinct_count ORDER BY order_date NULLS LAST, status
