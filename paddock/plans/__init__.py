"""Layer jobs: the racing warehouse configured from the generic operators."""
