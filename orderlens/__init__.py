"""Order and payment analytics on Apache Spark."""
