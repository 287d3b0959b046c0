"""Data mart for worker readiness. A worker is ready when both their account and project assignment are active."""
