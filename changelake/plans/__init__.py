"""Jobs over the stored tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding the tables as ``<name>.parquet``.
"""
