"""Built-in jobs. Each takes a SparkSession and a data directory (see ``sources.tables``) and returns a DataFrame.

Records are not deduplicated, and code comparisons are case- and whitespace-sensitive. Auxiliary reports
are written to the ``delaylab`` log. Jobs that persist a table or model write it to a new directory
under ``spark.checkpoint.dir``; the underlying classes accept a custom path.
"""
