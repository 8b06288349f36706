"""DataFrame -> DataFrame operators composed from Spark primitives."""
