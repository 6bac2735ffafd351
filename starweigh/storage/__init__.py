"""Storage for intermediate and output tables as plain Parquet on the cluster's file system."""
