"""Recruiting marts: hiring targets, reachable candidates and the work roster."""
