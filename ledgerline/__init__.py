"""ledgerline: Spark jobs that load receipt-app JSON exports into tables and
answer business and data-quality questions on them."""

__all__ = ["__version__"]
__version__ = "0.1.0"
