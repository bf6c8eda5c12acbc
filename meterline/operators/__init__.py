"""DataFrame transformations and statistics. Chain DataFrame-first functions with ``transform``."""
