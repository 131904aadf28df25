-- DuckDB's edit distance counts bytes, so it only narrows the pairs; each position is then tried in turn.
-- uses: clean_customers, text_rules
WITH newest AS (
    SELECT * FROM clean_customers QUALIFY batch_date = max(batch_date) OVER (PARTITION BY customer_id)
), accounts AS (
    SELECT customer_id, nullif(email, '') AS email, lower(city) AS town, lower(trim(customer_name, spaces)) AS person
    FROM newest, text_rules
    WHERE city NOT IN ('', 'UNKNOWN') AND person <> ''
), near AS MATERIALIZED (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.person AS x, b.person AS y,
           coalesce(a.email = b.email, false) AS same_email
    FROM accounts a JOIN accounts b ON a.town = b.town AND a.customer_id < b.customer_id
    WHERE CASE WHEN abs(length(a.person) - length(b.person)) <= 1 THEN levenshtein(a.person, b.person) <= 4 END
)
SELECT customer_a, customer_b, (x <> y)::INT AS name_distance, same_email
FROM near
WHERE list_bool_or([
    left(x, cut) = left(y, cut) AND (substr(x, cut + 2) IN (substr(y, cut + 1), substr(y, cut + 2))
                                     OR substr(x, cut + 1) = substr(y, cut + 2))
    FOR cut IN range(length(x) + 1)
])
