"""End-to-end jobs and the named queries built from them.

Every query function takes ``(spark, tables_dir)``: the folder holding the
captured tables as Parquet. Job functions take explicit input and output
locations instead.
"""
