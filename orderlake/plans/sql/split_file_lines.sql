-- The non-blank lines of the order files, numbered from the header's 0, with their fields; null if broken.
-- uses: text_rules
SELECT batch_date, file_name, line_text,
       row_number() OVER (PARTITION BY batch_date, file_name ORDER BY line_seq) - 1 AS record_no,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
           if(field LIKE '"%', replace(field[2:-3], '""', '"'), left(field, length(field) - 1))
           FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),')
       ] END AS fields
FROM order_file_lines
WHERE trim(line_text, (SELECT spaces FROM text_rules)) <> ''
