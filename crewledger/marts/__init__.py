"""Data marts, organized by subject area.

Each module defines models, which transform input DataFrames into one DataFrame, followed by the subject's queries,
which take a SparkSession and the directory of raw tables.
"""
