"""Define data quality checks, count their failures and list the failing rows."""
