"""Read-only data quality checks that report issues in the sheets and how a load handles them."""
