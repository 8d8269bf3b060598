"""Jobs and ready-made queries over a data directory of the stored tables."""
