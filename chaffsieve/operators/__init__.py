"""DataFrame-to-DataFrame operators: screening, Hamming joins, deduplication, admission, models."""
