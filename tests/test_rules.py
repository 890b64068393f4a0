"""Edge cases of individual rules on small tables built by the tests."""

import datetime as dt

from rxtrends.operators import quality
from rxtrends.operators.products import top_chemicals_per_section
from tests.builders import catalogue, landed, line

SERIES = "cohort string, date date, items bigint, ItemsPer1000 double"


def test_quarantine_reasons_in_order(spark):
    rows = [
        line("2022-11", source_file="EPD_202213"),  # not a real month
        line("2022-11", year_month=202210, practice=None),  # month mismatch wins over null practice
        line("2022-11", practice=None, code="05"),  # null practice wins over bad code
        line("2022-11", code="0501013B0AAAB", items=None),  # bad code wins over null items
        line("2022-11", items=None),
        line("2022-11", practice="Z00998", code="0501013b0AAABAB", year_month=None),  # passes
    ]
    got = [r["reason"] for r in quality.quarantined(landed(spark, rows)).collect()]
    assert sorted(got) == sorted(["bad_file_name", "month_mismatch", "null_practice", "bad_code", "null_items"])
    assert quality.passing(landed(spark, rows)).count() == 1


def test_inventory_statuses(spark):
    rows = [line("2023-01"), line("2023-02"), line("2023-03")]
    cat = catalogue(spark, ["2023-01", "2023-02", "2023-02", "2023-04"])
    got = {r["file_name"]: (r["status"], r["catalogue_entries"], r["lines"])
           for r in quality.extract_inventory(landed(spark, rows), cat).collect()}
    assert got == {
        "EPD_202301": ("ok", 1, 1),
        "EPD_202302": ("ambiguous", 2, 1),
        "EPD_202303": ("unlisted", 0, 1),
        "EPD_202304": ("not_landed", 1, 0),
    }


def test_late_lines_use_a_strict_grace_boundary(spark):
    t0 = dt.datetime(2023, 3, 1, 8, 0)
    rows = [
        line("2023-01", landed=t0, items=1),
        line("2023-01", landed=t0 + dt.timedelta(days=7), items=2),  # exactly 7 days: not late
        line("2023-01", landed=t0 + dt.timedelta(days=7, seconds=1), items=4),
        line("2023-01", landed=t0 + dt.timedelta(days=30, hours=23), items=None),
    ]
    r = quality.late_lines(landed(spark, rows)).first()
    assert (r["lines"], r["late_lines"], r["late_items"], r["max_delay_days"]) == (4, 2, 4, 30)


def test_top_chemicals_ties_by_code_and_nulls_last(spark):
    fact = spark.createDataFrame(
        [
            ("0501013B0AA", 2020, 5),
            ("0501012G0AA", 2020, 5),
            ("0501011P0AA", 2020, None),
            ("0501015P0AA", 2020, 9),
            ("0501021A0AA", 2020, 1),
            ("0501030I0AA", 2020, 2),
            ("0501040H0AA", 2020, 3),
        ],
        "bnf_code string, year int, items bigint",
    )
    got = [(r["rank"], r["chemical_code"]) for r in top_chemicals_per_section(fact).orderBy("rank").collect()]
    assert got == [(1, "0501015P0"), (2, "0501012G0"), (3, "0501013B0"), (4, "0501040H0"), (5, "0501030I0")]
