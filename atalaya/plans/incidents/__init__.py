"""Theft report ingestion, cleaning, exploratory reports, trends, geographic analysis and models."""
