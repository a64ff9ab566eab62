"""A dimensional sales warehouse on Spark with point-in-time history for every sale."""
