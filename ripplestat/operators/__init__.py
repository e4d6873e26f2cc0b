"""DataFrame operators: flatten, merge, marts, reports, checks and validations."""
