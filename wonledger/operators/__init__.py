"""DataFrame operators of the spending pipeline."""
