-- Every raw customer with standardised email and city.
-- uses: customer_text, text_rules
SELECT customer_text.* REPLACE (trim(lower(email), spaces) AS email, trim(coalesce(city, 'UNKNOWN'), spaces) AS city)
FROM customer_text, text_rules
