"""DataFrame operators shared by the jobs. They keep partitions balanced under key skew."""
