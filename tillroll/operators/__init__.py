"""DataFrame-in, DataFrame-out operators of the retention analyses."""
