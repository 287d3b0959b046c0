"""Generic, domain-agnostic DataFrame operators. All handle skew, so a hot key cannot overload a single task."""
