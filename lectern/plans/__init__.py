"""Jobs: each takes ``(spark, source_dir)`` and returns the report or result DataFrame.

``source_dir`` holds one Parquet dataset per raw table (``talks.parquet``,
``tags.parquet``, ...). Jobs that store collections write below the session's
``spark.checkpoint.dir`` unless given an explicit target.
"""
