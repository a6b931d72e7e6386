"""Ingestion and analysis of the fan forum's daily listings and comments."""
