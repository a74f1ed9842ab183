"""Data quality checks, the layer validation suite, and cross-layer reconciliations."""
