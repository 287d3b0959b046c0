"""Campaign attribution for sign-ups and their downstream conversions."""
