"""User-facing jobs: each is a function of ``(spark, data_dir)`` that reads
the tables in ``data_dir`` and returns its result as a DataFrame."""
