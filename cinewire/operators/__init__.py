"""DataFrame-to-DataFrame operators for the ratings and news analyses."""
