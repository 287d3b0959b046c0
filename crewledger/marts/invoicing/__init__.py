"""Data mart for contributor invoices and payments."""
