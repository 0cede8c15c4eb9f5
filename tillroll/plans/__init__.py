"""Pipelines that filter, join, clean and enrich the raw sources to build the sales fact table."""
