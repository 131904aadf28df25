"""A Bronze/Silver/Gold data lake for daily retail orders, built on PySpark."""

__version__ = "0.1.0"
