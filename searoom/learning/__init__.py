"""Models trained on vessel tracks, with distributed feature aggregation and training in Spark."""
