"""Structured Streaming variants of the ingest jobs.

Extract lines arrive as files in a landing folder. A streaming aggregation
keeps the monthly rollup in Spark's state store and emits, per micro-batch,
the rows whose totals changed; a ``foreachBatch`` sink merges them into the
stored rollup by replacing just the months they belong to. Progress and
state live in the query's checkpoint location, so a restarted query reads
each line exactly once, and the sink writes full totals, so replaying a
micro-batch after a failure writes the same rows again. The checked ingest
needs no state: it adds each batch's sums to the stored months and records the
batch with them.
"""

from rxtrends.streaming.ingest import (
    RAW_LINE_SCHEMA,
    run_checked_ingest,
    run_cohort_series_ingest,
    run_rollup_ingest,
)

__all__ = [
    "RAW_LINE_SCHEMA",
    "run_checked_ingest",
    "run_cohort_series_ingest",
    "run_rollup_ingest",
]
