"""Ready-made jobs over a folder of keyed-log tables.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Batch functions are lazy; job
functions that run a stream write their outputs under the session's work
folder (``spark.checkpoint.dir``) and return what a reader of the output sees.
"""
