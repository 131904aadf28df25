"""Models trained on the order history. Each uses only the batches delivered up to its ``as_of`` date."""
