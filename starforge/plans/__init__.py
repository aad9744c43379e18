"""Warehouse loaders and the reports, checks and models built on them."""
