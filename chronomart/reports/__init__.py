"""Analyst reports over the marts: late-arriving data, attribution, history and sales performance."""
