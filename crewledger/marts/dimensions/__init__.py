"""Dimension tables that fact tables join to."""
