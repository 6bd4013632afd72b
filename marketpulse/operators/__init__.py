"""DataFrame operators: filters, tagging, scoring, spelling, merges and series."""
