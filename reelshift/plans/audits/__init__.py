"""Pre-migration and post-change data quality checks, and foreign key traversal."""
