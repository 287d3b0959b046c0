"""Fraud detection signals for contributor accounts."""
