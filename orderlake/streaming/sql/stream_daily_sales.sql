-- uses: daily_sales_summary
SELECT * FROM daily_sales_summary
