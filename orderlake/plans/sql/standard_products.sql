-- Every raw product with a stripped name and a numeric price.
-- uses: product_text, text_rules
SELECT product_text.* REPLACE (
           trim(product_name, spaces) AS product_name,
           CASE WHEN regexp_full_match(trim(unit_price, spaces), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(trim(unit_price, spaces) AS DOUBLE))
                THEN try_cast(trim(unit_price, spaces) AS DOUBLE) END AS unit_price)
FROM product_text, text_rules
