"""Column expressions: liquid rule, file-name months, code prefixes, rates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxtrends.functions import (
    code_starts_with_any,
    is_liquid,
    month_from_file_name,
    per_1000,
    period_range,
    practice_kept,
)

LIQUID_CASES = [
    ("Amoxicillin 125mg/5ml oral suspension", True),
    ("Eye drops 0.5%", True),
    ("Syrup 100ml", True),
    ("Syrup 5 ml", True),
    ("Syrup 250mg/5ml", False),
    ("Syrup 2.5ml", False),
    ("Oral Solution", False),
    ("Amoxicillin_Oral Susp 125mg/5ml", False),
    ("X susp 1", True),
    ("X susp", False),
    ("Oral solution tablets", False),
    ("solution cap 1", False),
    ("solution capsule", False),
    ("solution_capsule", True),
    ("Soluble Tablet solution", True),
    ("soluble tablets for solution", False),
    ("eye drops", True),
    ("syrup 100ml", True),
    (None, None),
]


def test_liquid_rule(spark):
    df = spark.createDataFrame(LIQUID_CASES, "d string, expected boolean")
    got = df.select("d", "expected", is_liquid("d").alias("liquid")).collect()
    for row in got:
        assert row["liquid"] == row["expected"], row["d"]


def test_liquid_rule_folded(spark):
    df = spark.createDataFrame([("X Oral Susp 125mg/5ml",)], "d string")
    row = df.select(is_liquid("d").alias("a"), is_liquid("d", fold_case=True).alias("b")).first()
    assert (row["a"], row["b"]) == (False, True)


@pytest.mark.parametrize(
    "name,expected",
    [
        ("EPD_202211", dt.date(2022, 11, 1)),
        ("EPD_201401", dt.date(2014, 1, 1)),
        ("EPD_202213", None),
        ("EPD_202200", None),
        ("epd_201405", None),
        ("EPD_201811 ", None),
        ("EPD_SNOMED_201811", None),
        ("EPD_2018", None),
        (None, None),
    ],
)
def test_month_from_file_name(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(month_from_file_name("n")).first()[0] == expected


def test_practice_kept(spark):
    df = spark.createDataFrame([("Y00998",), ("Y99801",), (None,), ("Z00998 ",)], "p string")
    kept = [r[0] for r in df.where(practice_kept("p")).collect()]
    assert sorted(kept) == ["Y99801", "Z00998 "]


def test_code_prefix_ignores_case(spark):
    df = spark.createDataFrame(
        [("0501013b0AA0001",), ("0501013B0AA0001",), ("0501012G0AA0001",), (None,)], "c string"
    )
    got = [r[0] for r in df.where(code_starts_with_any("c", ["0501013B0"])).collect()]
    assert sorted(got) == ["0501013B0AA0001", "0501013b0AA0001"]


def test_code_prefix_pushes_digits_to_scan(spark, scratch):
    path = f"{scratch}/codes"
    spark.createDataFrame([("0501013B0AA0001",)], "c string").write.parquet(path)
    plan = spark.read.parquet(path).where(code_starts_with_any("c", ["0501013B0"]))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(c,0501013)" in plan


def test_rate_multiplies_first_and_is_null_for_zero_population(spark):
    df = spark.createDataFrame(
        [(4098890, 54316600), (4214207, 54786300), (2909599, 56536400), (2513631, 56550138),
         (492234, 56550138), (5, 0), (5, None)],
        "items long, population long",
    )
    got = [r[0] for r in df.select(per_1000("items", "population")).collect()]
    assert got[:5] == [
        75.46293398334947,
        76.9208177956898,
        51.464171754834055,
        44.449599751639866,
        8.70438194156131,
    ]
    assert got[5] is None and got[6] is None


def test_period_range(spark):
    rows = period_range(spark, "2014-01", "2023-02").collect()
    assert len(rows) == 110
    assert rows[0]["file_name"] == "EPD_201401" and rows[-1]["month"] == dt.date(2023, 2, 1)


def test_month_label(spark):
    df = spark.range(1, 13).select(F.make_date(F.lit(2020), F.col("id").cast("int"), F.lit(1)).alias("d"))
    from rxtrends.functions import month_label

    assert [r[0] for r in df.select(month_label("d")).collect()] == [
        "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"
    ]
