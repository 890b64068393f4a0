"""Small landed tables built by the tests; every row is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

RAW_DDL = (
    "source_file string, YEAR_MONTH int, ICB_CODE string, PRACTICE_NAME string, PRACTICE_CODE string, "
    "BNF_CHEMICAL_SUBSTANCE string, CHEMICAL_SUBSTANCE_BNF_DESCR string, BNF_CODE string, "
    "BNF_DESCRIPTION string, BNF_CHAPTER_PLUS_CODE string, QUANTITY double, ITEMS bigint, "
    "TOTAL_QUANTITY double, ADQUSAGE double, NIC decimal(18,2), ACTUAL_COST decimal(18,5), "
    "landed_at timestamp_ntz"
)


def line(
    month: str,
    code: str = "0501013B0AAABAB",
    items: int | None = 1,
    practice: str | None = "Z00001",
    description: str | None = "Amoxicillin 250mg capsules",
    chapter: str | None = "05: Infections",
    nic: str = "1.00",
    landed: dt.datetime | None = None,
    source_file: str | None = None,
    year_month: int | None = None,
    icb: str = "ZC01",
):
    y, m = (int(x) for x in month.split("-"))
    return (
        source_file or f"EPD_{y:04d}{m:02d}",
        year_month if year_month is not None else y * 100 + m,
        icb,
        "MADE-UP PRACTICE",
        practice,
        code[:9].upper(),
        "Made-up chemical",
        code,
        description,
        chapter,
        1.0,
        items,
        float(items or 0),
        None,
        Decimal(nic),
        Decimal(nic),
        landed or dt.datetime(y, m, 28) + dt.timedelta(days=40),
    )


def landed(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def catalogue(spark, months):
    rows = [
        (f"id-{i}", f"EPD_{m.replace('-', '')}", f"https://files.example.org/{i}", "CSV",
         dt.datetime(2023, 1, 1), 10)
        for i, m in enumerate(months)
    ]
    return spark.createDataFrame(
        rows,
        "resource_id string, name string, url string, format string, last_modified timestamp, size_bytes bigint",
    )


def month_list(first: str, last: str) -> list[str]:
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out
