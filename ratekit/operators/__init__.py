"""DataFrame-in, DataFrame-out operators for the rating workload."""
