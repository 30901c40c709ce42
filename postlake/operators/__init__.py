"""DataFrame -> DataFrame operators of the post lake, built from Spark's own expressions."""
