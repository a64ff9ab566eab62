"""The star schema of a food-truck business, implemented as DataFrame transformations."""
