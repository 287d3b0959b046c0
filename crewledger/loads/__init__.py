"""Tables that are kept up to date by incremental loads instead of being rebuilt."""
