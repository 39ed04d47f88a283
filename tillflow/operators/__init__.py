"""DataFrame-to-DataFrame operators: quality rules, cleaning, modelling, reports."""
