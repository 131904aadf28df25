"""The data quality gate, and reports on source data issues and how cleaning handles them."""
