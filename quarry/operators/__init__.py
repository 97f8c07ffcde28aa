"""DataFrame-to-DataFrame operators that Spark lacks as one call."""
