"""Readers: raw extracts by name, population release, catalogue resolution, series files."""

import datetime as dt
import os

import pytest

from rxtrends.sources import (
    population_from_release,
    read_population_csv,
    read_raw_csv,
    read_series_csv,
    scan_raw_lines,
)

HEADER = "PRACTICE_CODE,BNF_CODE,BNF_CHAPTER_PLUS_CODE,BNF_DESCRIPTION,ITEMS,NIC,ACTUAL_COST,TOTAL_QUANTITY,EXTRA"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_raw_csv_binds_by_name_and_keeps_leading_zeros(spark, scratch):
    # Made-up extract lines for the test.
    _write(f"{scratch}/EPD_202211", HEADER + "\nZ00001,0501013B0AAABAB,05: Infections,Amox 5ml,3,1.50,1.40000,15,x\n")
    reordered = "ITEMS,BNF_CODE,PRACTICE_CODE,BNF_CHAPTER_PLUS_CODE,BNF_DESCRIPTION,NIC,ACTUAL_COST,TOTAL_QUANTITY"
    _write(f"{scratch}/EPD_202212", reordered + "\n7,0212000B0AAAAAA,Z00002,02: Cardio,Tab,2.00,1.90000,70\n")
    df = read_raw_csv(spark, [f"{scratch}/EPD_202211", f"{scratch}/EPD_202212"])
    rows = {r["month"]: r for r in df.collect()}
    nov, dec = rows[dt.date(2022, 11, 1)], rows[dt.date(2022, 12, 1)]
    assert nov["bnf_code"] == "0501013B0AAABAB" and nov["items"] == 3
    assert dec["bnf_code"] == "0212000B0AAAAAA" and dec["practice_code"] == "Z00002" and dec["items"] == 7
    assert str(dec["nic"]) == "2.00"


def test_raw_csv_all_digit_codes_stay_text(spark, scratch):
    _write(f"{scratch}/EPD_202101", HEADER + "\nZ00001,0501000000000001,05: Infections,x,1,1.00,1.00000,1,\n")
    row = read_raw_csv(spark, [f"{scratch}/EPD_202101"]).first()
    assert row["bnf_code"] == "0501000000000001"


def test_raw_csv_bad_number_fails(spark, scratch):
    _write(f"{scratch}/EPD_202102", HEADER + "\nZ00001,0501,05,x,many,1.00,1.00000,1,\n")
    with pytest.raises(Exception, match="ITEMS"):
        read_raw_csv(spark, [f"{scratch}/EPD_202102"]).collect()


def test_raw_scan_missing_column_fails(spark):
    df = spark.createDataFrame([("EPD_202101", "Z1")], "source_file string, PRACTICE_CODE string")
    with pytest.raises(ValueError, match="BNF_CODE"):
        scan_raw_lines(df)


def test_raw_scan_wrong_type_fails(spark):
    df = spark.createDataFrame(
        [("EPD_202101", "Z1", "05", "05: I", "d", True, 1.0, 1.0, 1.0)],
        "source_file string, PRACTICE_CODE string, BNF_CODE string, BNF_CHAPTER_PLUS_CODE string, "
        "BNF_DESCRIPTION string, ITEMS boolean, NIC double, ACTUAL_COST double, TOTAL_QUANTITY double",
    )
    with pytest.raises(TypeError, match="ITEMS"):
        scan_raw_lines(df)


def _release(spark, rows):
    return spark.createDataFrame(rows, "CDID string, ENPOP string, WAPOP string")


def test_population_keeps_year_rows_and_appends_assumed(spark):
    rel = _release(spark, [("Unit", "", ""), ("2021", "56536400", "1"), ("2022", "57000000", ""), ("note", "x", "")])
    got = {r["year"]: (r["population"], r["source"]) for r in population_from_release(rel).collect()}
    assert got == {2021: (56536400, "file"), 2022: (57000000, "file"), 2023: (56550138, "assumed")}


def test_population_identical_duplicates_count_once(spark):
    rel = _release(spark, [("2021", "5", ""), ("2021", "5", "")])
    assert population_from_release(rel, assumed={}).count() == 1


def test_population_conflicting_duplicates_fail(spark):
    rel = _release(spark, [("2021", "5", ""), ("2021", "6", "")])
    with pytest.raises(Exception, match="different values for year 2021"):
        population_from_release(rel, assumed={}).collect()


def test_population_other_geography_and_empty_values(spark):
    rel = _release(spark, [("2021", "5", ""), ("2020", "4", "7")])
    got = {r["year"]: r["population"] for r in population_from_release(rel, "WAPOP", {}).collect()}
    assert got == {2021: None, 2020: 7}


def test_population_csv_release(spark, scratch):
    text = (
        '"Title"\n"CDID","SCPOP","ENPOP"\n"PreUnit","",""\n"Unit","",""\n'
        '"Release Date","14-11-2023","14-11-2023"\n"1971","5","46411700"\n"2021","6","56536400"\n'
    )
    _write(f"{scratch}/pop.csv", text)
    pop = population_from_release(read_population_csv(spark, f"{scratch}/pop.csv"))
    got = {r["year"]: r["population"] for r in pop.collect()}
    assert got[1971] == 46411700 and got[2021] == 56536400 and got[2022] == 56550138


def _catalogue(spark, names):
    rows = [(n, f"https://files.example.org/{i}", dt.datetime(2023, 1, 1)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "name string, url string, last_modified timestamp")


def test_series_csv_with_and_without_index(spark, scratch):
    _write(f"{scratch}/s/cohort=spending-05/part-0.csv", ",date,items,ItemsPer1000\n0,2014-01-01,5.0,0.5\n1,2014-02-01,6,0.6\n")
    _write(f"{scratch}/s/lqd_spending-05.csv", "date,items,ItemsPer1000\n2014-01-01,2.0,0.2\n")
    rows = sorted(tuple(r) for r in read_series_csv(spark, f"{scratch}/s").collect())
    assert rows == [
        ("lqd_spending-05", dt.date(2014, 1, 1), 2, 0.2),
        ("spending-05", dt.date(2014, 1, 1), 5, 0.5),
        ("spending-05", dt.date(2014, 2, 1), 6, 0.6),
    ]


def test_series_csv_rejects_fractional_items(spark, scratch):
    _write(f"{scratch}/t/x.csv", "date,items,ItemsPer1000\n2014-01-01,5.5,0.5\n")
    with pytest.raises(Exception, match="whole number"):
        read_series_csv(spark, f"{scratch}/t").collect()
