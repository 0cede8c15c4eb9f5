"""Predefined jobs that use the default settings. Each takes a SparkSession and a data directory.

The directory contains the source tables as ``<name>.parquet``. Jobs that write output accept
``output_dir``; if it is omitted, they write to scratch space that lasts until the application ends.

Each job reads the raw tables and builds only the fact columns it needs. To run many reports, build
or publish the fact table once and pass it to the functions in `tillroll.reports`.
"""
