"""Streaming queries that update tables incrementally as raw files arrive.

Each query processes all available data and returns its table. Rerunning it with the same output directory resumes
from the checkpoint. With a trigger ``interval`` such as ``"1 minute"``, it keeps running instead.
"""
