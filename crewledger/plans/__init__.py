"""Model declarations, job definitions and refresh orchestration."""
