-- uses: basket_products
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_products)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT max(basket) FROM basket_products) / (a.baskets * b.baskets) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
