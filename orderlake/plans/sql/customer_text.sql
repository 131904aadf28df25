-- Raw customers with missing tokens as null.
-- uses: text_rules
SELECT row_seq, batch_date,
       CASE WHEN NOT list_contains((SELECT missing FROM text_rules), COLUMNS(* EXCLUDE (row_seq, batch_date)))
            THEN COLUMNS(* EXCLUDE (row_seq, batch_date)) END
FROM landing_customers
