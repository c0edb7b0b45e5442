"""The jobs, one module per domain.  Every query function takes ``(spark, root, ...)``
where ``root`` is the folder holding the input tables as ``<name>.parquet``."""
