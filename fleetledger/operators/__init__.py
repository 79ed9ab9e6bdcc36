"""DataFrame operators: the billing model, fleet and demand marts and reports."""
