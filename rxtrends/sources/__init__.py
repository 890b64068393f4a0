"""Readers: raw extracts, population releases, the file catalogue, stored tables."""
from rxtrends.sources.extracts import bind_raw_columns, read_raw_csv, scan_raw_lines
from rxtrends.sources.manifest import read_manifest
from rxtrends.sources.population import population_from_release, read_population_csv
from rxtrends.sources.stored import read_rollup, read_series_csv
from rxtrends.sources.tables import read_table

__all__ = [
    "bind_raw_columns",
    "population_from_release",
    "read_manifest",
    "read_population_csv",
    "read_raw_csv",
    "read_rollup",
    "read_series_csv",
    "read_table",
    "scan_raw_lines",
]
