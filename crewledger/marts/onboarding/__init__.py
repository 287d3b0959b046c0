"""Data mart for applicant onboarding: registration, qualification and quiz attempts."""
