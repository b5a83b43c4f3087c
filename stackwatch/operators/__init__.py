"""DataFrame-to-DataFrame operators of the emission computation."""
