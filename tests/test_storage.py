"""Part replacement that survives a stop, and readers that refuse what they cannot read."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtrends.functions.periods import month_from_file_name
from rxtrends.plans.storage import PartTable
from rxtrends.sources.population import population_from_release


SCHEMA = T.StructType().add("value", "integer").add("part", "string").add("year", "integer")


def _stored(spark, table):
    return sorted(tuple(r) for r in table.read(spark).collect())


def _parts(spark, *parts):
    return spark.createDataFrame(parts, "part string, year int")


@pytest.mark.parametrize("stop", ["before the rows", "while rows are written", "before the record"])
def test_stopped_replacement_changes_nothing(spark, scratch, monkeypatch, stop):
    table = PartTable(f"{scratch}/table", SCHEMA, ("part", "year"))
    old = spark.createDataFrame([(1, "a:b", 1), (2, "b", 1), (3, "b", 2)], SCHEMA)
    table.replace(old, _parts(spark))
    new = old.withColumn("value", F.col("value") * 10)
    with monkeypatch.context() as patch:
        if stop == "while rows are written":
            new = new.withColumn("value", F.when(F.col("year") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("value")).cast("int"))
        else:
            real, writes = DataFrameWriter.parquet, []

            def parquet(self, path, *args, **kwargs):
                writes.append(path)
                if len(writes) == (1 if stop == "before the rows" else 2):
                    raise RuntimeError("stopped")
                return real(self, path, *args, **kwargs)

            patch.setattr(DataFrameWriter, "parquet", parquet)
        with pytest.raises(Exception, match="stopped"):
            table.replace(new, _parts(spark))
    assert _stored(spark, table) == [(1, "a:b", 1), (2, "b", 1), (3, "b", 2)]
    table.replace(old.where("value = 2"), _parts(spark, ("a:b", 1), ("b", 2)))
    assert _stored(spark, table) == [(2, "b", 1)]


def test_reader_keeps_whole_parts_during_a_replacement(spark, scratch):
    table = PartTable(f"{scratch}/table", SCHEMA, ("part", "year"))
    table.replace(spark.range(1000).selectExpr("1 as value", "'a' as part", "cast(id % 4 as int) as year"), _parts(spark))
    reading = table.read(spark)
    table.replace(spark.range(500).selectExpr("2 as value", "'a' as part", "cast(id % 2 as int) as year"), _parts(spark, ("a", 3)))
    assert [tuple(r) for r in reading.groupBy("value").count().collect()] == [(1, 1000)]
    # Years 0 and 1 are new, 2 is as it was and 3 is empty.
    assert sorted(tuple(r) for r in table.read(spark).groupBy("year", "value").count().collect()) == [(0, 2, 250), (1, 2, 250), (2, 1, 250)]


def test_filters_on_parts_open_only_their_files(spark, scratch):
    table = PartTable(f"{scratch}/table", SCHEMA, ("part", "year"))
    table.replace(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "b", 2)], SCHEMA), _parts(spark))
    table.replace(spark.createDataFrame([(4, "b", 1)], SCHEMA), _parts(spark))
    plan = table.read(spark).where("part = 'b'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "part#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert _stored(spark, table) == [(1, "a", 1), (3, "b", 2), (4, "b", 1)]


def test_unreadable_population_fails(spark):
    release = spark.createDataFrame([("2020", "56,536,400")], "CDID string, ENPOP string")
    with pytest.raises(Exception, match="not a whole number"):
        population_from_release(release).collect()


def test_file_name_with_a_line_break_names_no_month(spark):
    names = spark.createDataFrame([("EPD_202211\n",), ("EPD_202211",)], "name string")
    found = [r[0] for r in names.select(month_from_file_name("name")).collect()]
    assert found == [None, dt.date(2022, 11, 1)]


def test_record_is_one_file_without_joining_in_one_task(spark, scratch, monkeypatch):
    table = PartTable(f"{scratch}/table", SCHEMA, ("part", "year"))
    real, plans = DataFrameWriter.parquet, {}

    def parquet(self, path, *args, **kwargs):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    table.replace(spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA), _parts(spark, ("c", 3)))
    record = plans[f"{table.path}/record"]
    assert "Join" in record and "Coalesce" not in record
    assert len(list(Path(table.path, "record").glob("part-*"))) == 1
