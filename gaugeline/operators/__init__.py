"""DataFrame transformations. Data quality errors are returned as rows, never raised as exceptions."""
