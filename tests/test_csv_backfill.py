"""Backfill from a folder of monthly CSV files; every line is made up for the test."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from rxtrends.plans.backfill import RollupStore, csv_backfill
from rxtrends.sources.extracts import files_with_inner_breaks, read_raw_csv

HEADER = "PRACTICE_CODE,BNF_CODE,BNF_CHAPTER_PLUS_CODE,BNF_DESCRIPTION,ITEMS,NIC,ACTUAL_COST,TOTAL_QUANTITY"


def _folder(root: str, **files: str) -> Path:
    folder = Path(root) / "extracts"
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name.replace("__", ".")).write_text(text, encoding="utf-8", newline="")
    return folder


def _line(name: str, items: str = "2", code: str = "0501013B0") -> str:
    return f"Z1,{code},05: Infections,{name},{items},1.25,1.10000,7.0\n"


def _names(rollup):
    return sorted((r["month"].month, r["bnf_name"] is None, r["bnf_name"] or "", r["items"]) for r in rollup.collect())


def test_text_survives_and_columns_bind_by_name(spark, scratch):
    text = '"Susp, ""x""\nµg"'
    reordered = "ITEMS,BNF_CODE,EXTRA,PRACTICE_CODE,BNF_DESCRIPTION,BNF_CHAPTER_PLUS_CODE,NIC,TOTAL_QUANTITY,ACTUAL_COST\n"
    folder = _folder(
        scratch,
        EPD_202201=f"{HEADER}\n" + _line(text) * 2 + _line("") + _line('""') + _line(" a "),
        EPD_202202__csv=reordered + "5,0501013b0,?,Z1,b,05: Infections,1.25,7.0,1.1\n9,05,?,Y998,b,c,1,1,1\n",
    )
    rollup = csv_backfill(spark, str(folder), RollupStore(f"{scratch}/store"))
    assert _names(rollup) == [
        (1, False, "", 2), (1, False, " a ", 2), (1, False, 'Susp, "x"\nµg', 4), (1, True, "", 2), (2, False, "b", 5),
    ]
    february = rollup.where("month = '2022-02-01'").first()
    assert (february["bnf_code"], february["net_cost"], february["quantity"]) == ("0501013b0", Decimal("1.25"), 7.0)


def test_only_new_or_requested_months_are_read(spark, scratch):
    folder = _folder(scratch, EPD_202201=f"{HEADER}\n{_line('a')}")
    store = RollupStore(f"{scratch}/store")
    csv_backfill(spark, str(folder), store)
    # The recorded month's file can no longer be read; only the added one may be opened.
    _folder(scratch, EPD_202201="broken\n", EPD_202202=f"{HEADER}\n{_line('b')}")
    assert _names(csv_backfill(spark, str(folder), store)) == [(1, False, "a", 2), (2, False, "b", 2)]
    written = {p: p.stat().st_mtime_ns for p in Path(scratch, "store").rglob("*.parquet")}
    csv_backfill(spark, str(folder), store)
    assert written == {p: p.stat().st_mtime_ns for p in Path(scratch, "store").rglob("*.parquet")}
    _folder(scratch, EPD_202201=f"{HEADER}\n{_line('c', '3')}", EPD_202202="broken\n")
    assert _names(csv_backfill(spark, str(folder), store, reload=["2022-01"])) == [(1, False, "c", 3), (2, False, "b", 2)]
    with pytest.raises(ValueError, match="2021-05"):
        csv_backfill(spark, str(folder), store, reload=[dt.date(2021, 5, 1)])


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"EPD_202213": HEADER}, "gives no month"),
        ({"notes__txt": HEADER}, "gives no month"),
        ({"EPD_202201": HEADER, "EPD_202201__csv": HEADER}, "two extract files"),
        ({"EPD_202201": HEADER.replace("NIC,", "") + "\n"}, "missing required columns: NIC"),
        ({"EPD_202201": f"{HEADER}\n{_line('a', 'two')}"}, "ITEMS"),
    ],
)
def test_unusable_files_fail_and_store_nothing(spark, scratch, files, message):
    store = RollupStore(f"{scratch}/store")
    with pytest.raises(Exception, match=message):
        csv_backfill(spark, str(_folder(scratch, **files)), store)
    assert store.recorded(spark).count() == 0


def test_large_files_without_inner_line_breaks_are_read_by_many_tasks(spark, scratch):
    plain, broken = _line('"a, ""b"""') * 400, _line("a") * 200 + _line('"a\nb"') + _line("a") * 200
    folder = _folder(scratch, EPD_202201=f"{HEADER}\n{plain}", EPD_202202__csv=f"{HEADER}\n{broken}")
    files = [f"{folder}/EPD_202201", f"{folder}/EPD_202202.csv"]
    usual = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in usual:
            spark.conf.set(key, 2048)
        assert {p.rsplit("/", 1)[-1] for p in files_with_inner_breaks(spark, files)} == {"EPD_202202.csv"}
        assert read_raw_csv(spark, files[:1]).rdd.getNumPartitions() > 5
        assert read_raw_csv(spark, files[1:]).rdd.getNumPartitions() == 1
        found = read_raw_csv(spark, files).groupBy("month", "bnf_name").count().collect()
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert sorted((r["month"].month, r["bnf_name"], r["count"]) for r in found) == [(1, 'a, "b"', 400), (2, "a", 400), (2, "a\nb", 1)]
