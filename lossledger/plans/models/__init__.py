"""Small statistical models, fitted on Spark and evaluated on held-out data."""
