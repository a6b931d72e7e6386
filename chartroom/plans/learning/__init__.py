"""Machine learning models trained on chart, catalog and forum data.

Models are fitted with MLlib. Each is small and is stored as a regular table in the lake's
``models`` zone, with its evaluation metrics in that table's commit metadata.
"""
