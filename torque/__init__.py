"""Workshop analytics on Spark: clean a repair shop's raw exports, compute its
reports and dashboard cards."""
