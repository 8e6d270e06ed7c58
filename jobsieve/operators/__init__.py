"""DataFrame -> DataFrame operators of the vacancy workload."""
