"""Statistical models and iterative algorithms. Computation that scales with data size runs in Spark."""
