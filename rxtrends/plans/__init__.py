"""Jobs that write and maintain stored tables.

Stored tables are Parquet folders in parts, their natural unit of replacement:
months of the rollup, cohorts and years of the series. Replacing parts writes
their rows to a new folder and then records which folder counts for each, so
other parts are never touched, a part without rows ends up empty, and a stop in
between changes nothing. A month of the rollup is done once it is recorded.
"""
