"""DataFrame -> DataFrame operators of the transaction pipeline."""
