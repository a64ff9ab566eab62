"""Jobs that load and maintain a persisted warehouse. Each is safe to interrupt and rerun."""
