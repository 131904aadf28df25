-- uses: standard_customers
SELECT row_seq, raw.city AS delivered, tidy.city
FROM landing_customers raw JOIN standard_customers tidy USING (row_seq)
