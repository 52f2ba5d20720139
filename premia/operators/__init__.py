"""DataFrame-to-DataFrame operators of the sale-premium pipeline."""
