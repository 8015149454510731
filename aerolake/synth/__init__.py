"""Synthetic airport data generated as Spark jobs, consistent across tables."""
