"""Ready-made jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the Parquet
tables ``rx_lines`` (raw extract lines), ``pop_estimates`` (the population
release) and ``extract_catalogue`` (the publisher's file list). Each job
returns a DataFrame; jobs that maintain stored tables write them under a
fresh folder in the session's shared checkpoint location first.
"""
