"""DataFrame -> DataFrame operators of the check-in processing."""
