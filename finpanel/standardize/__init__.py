"""Rules that standardize as-filed facts into comparable, validated statements."""
