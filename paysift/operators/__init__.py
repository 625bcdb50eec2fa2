"""DataFrame operators: scoring, reporting windows, stored-table maintenance,
topic audits, run records and sketches."""
