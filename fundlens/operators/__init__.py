"""DataFrame-to-DataFrame operators of the funding report."""
