"""DataFrame -> DataFrame operators of the classification pipeline."""
