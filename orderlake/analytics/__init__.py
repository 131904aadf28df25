"""Sales, product, order and customer analytics built on the Silver tables."""
