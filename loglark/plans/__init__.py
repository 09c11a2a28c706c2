"""Named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder with the landing tables (``log_lines``,
``log_batches``, ``processed_logs``, ``host_labels``) as Parquet datasets.
"""
