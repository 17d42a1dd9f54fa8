"""DataFrame-to-DataFrame operators of the data-quality engine."""
