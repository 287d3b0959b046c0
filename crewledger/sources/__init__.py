"""Reading raw tables and storing results."""
