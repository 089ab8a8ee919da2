"""Named queries: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the service's tables as ``<name>.parquet``.  The
functions only compose the operators; all work runs on Spark.
"""
