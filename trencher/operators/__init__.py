"""DataFrame operators: reports, interval joins, listings, checks and changes."""
