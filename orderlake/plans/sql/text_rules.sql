-- One row: the missing tokens and the white space characters.
SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing,
       (SELECT string_agg(chr(point::INT), '') FROM range(9, 12289) AS points(point)
        WHERE regexp_matches(chr(point::INT), '[\pZ\t-\r\x1c-\x1f\x85]')) AS spaces
