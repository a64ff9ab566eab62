"""Sketch-based approximate aggregates and predictive models."""
