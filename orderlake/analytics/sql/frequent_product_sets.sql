-- uses: basket_products
WITH RECURSIVE subsets(basket, products) AS (
    SELECT basket, [product_id] FROM basket_products
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM subsets JOIN basket_products USING (basket)
    WHERE product_id > products[-1] AND len(products) < 4
)
SELECT products, len(products)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM basket_products) AS support
FROM subsets
WHERE len(products) > 1
GROUP BY products
HAVING count(*) >= 10
