"""Ready-made jobs over the landed tables ``change_feed``, ``ext_values`` and
``ext_changes``.  Each takes ``(spark, folder)`` where ``folder`` holds the
landed Parquet files, builds its tables under a fresh folder in the session's
checkpoint directory and returns a DataFrame of the result."""
