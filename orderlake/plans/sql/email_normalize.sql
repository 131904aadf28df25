-- uses: standard_customers
SELECT row_seq, raw.email AS delivered, tidy.email
FROM landing_customers raw JOIN standard_customers tidy USING (row_seq)
