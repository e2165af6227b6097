"""DataFrame-to-DataFrame operators over listings, scores and requests."""
