"""Warehouse tables, their loaders and the fact tables derived from them."""
