"""Analyst reports and exports built directly from the raw tables."""
