"""Reports on sales, challenges, accounts and app activity.

Reports take raw source tables and deduplicate rows that were exported more than once. Unless
documented otherwise, they include all statuses and soft-deleted rows.
"""
