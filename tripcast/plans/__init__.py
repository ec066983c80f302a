"""Jobs that chain operators end to end, from raw tables to results."""
