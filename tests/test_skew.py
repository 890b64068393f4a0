"""A practice and a product holding most of the rows still give whole, exact results."""

import collections

from rxtrends.operators.practices import practice_monthly_totals
from rxtrends.operators.rollup import kept_lines, monthly_rollup
from rxtrends.sources import scan_raw_lines
from tests.builders import landed, line


def test_hot_practice_and_product(spark):
    rows = []
    for i in range(3000):
        # Two thirds of the lines: one hub practice prescribing one product.
        rows.append(line("2022-11", items=1 + i % 5, practice="ZH0001"))
        if i % 2 == 0:
            rows.append(line("2022-11", items=2, practice=f"Z{i % 40:05d}", code=f"0501012G0AA{i % 7:04d}"))
    df = landed(spark, rows).repartition(16)
    lines = scan_raw_lines(df)

    totals = {r["practice_code"]: (r["lines"], r["items"]) for r in practice_monthly_totals(kept_lines(lines)).collect()}
    expected = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        expected[r[4]][0] += 1
        expected[r[4]][1] += r[11]
    assert totals == {k: tuple(v) for k, v in expected.items()}

    rollup = {r["bnf_code"]: r["items"] for r in monthly_rollup(lines).collect()}
    by_code = collections.Counter()
    for r in rows:
        by_code[r[7]] += r[11]
    assert rollup == dict(by_code)
