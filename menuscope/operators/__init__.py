"""DataFrame-in, DataFrame-out operators over listing tables."""
