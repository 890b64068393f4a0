"""Drug-code hierarchy and line filters.

A product code is text with significant leading zeros. Its chapter,
section, subsection and chemical are its first 2, 4, 6 and 9 characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix lengths of the code hierarchy.
CHAPTER_LEN = 2
SECTION_LEN = 4
SUBSECTION_LEN = 6
CHEMICAL_LEN = 9

# Practice codes ending in this suffix mark prescribing that cannot be tied
# to a practice; such lines are left out of every rollup.
UNATTRIBUTED_PRACTICE_SUFFIX = "998"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hierarchy_prefix(code: Column | str, length: int) -> Column:
    """The first ``length`` characters of a code, case unchanged."""
    return F.substring(_col(code), 1, length)


def practice_kept(practice: Column | str, suffix: str = UNATTRIBUTED_PRACTICE_SUFFIX) -> Column:
    """True for a practice code that is not null and does not end in ``suffix``.

    The test is case-sensitive and untrimmed. A null code yields false.
    """
    col = _col(practice)
    return F.coalesce(col.isNotNull() & ~col.endswith(suffix), F.lit(False))


def _leading_digits(prefix: str) -> str:
    match = re.match(r"[0-9]*", prefix)
    return match.group(0) if match else ""


def code_prefix_candidates(code: Column | str, prefixes: Iterable[str]) -> Column:
    """A necessary condition for :func:`code_starts_with_any` that scans can evaluate.

    Each prefix is reduced to its leading digits (digits have no case) and
    prefixes covered by a shorter one are dropped, leaving a plain OR of
    ``startswith`` tests that Parquet pushdown accepts.
    """
    col = _col(code)
    digits = sorted({_leading_digits(p.upper()) for p in prefixes}, key=len)
    if not digits or "" in digits:
        return F.lit(True)
    cover: list[str] = []
    for d in digits:
        if not any(d.startswith(c) for c in cover):
            cover.append(d)
    out = col.startswith(cover[0])
    for d in cover[1:]:
        out = out | col.startswith(d)
    return out


def sql_string(text: str) -> str:
    """``text`` as a quoted SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def code_starts_with_any_sql(code: str, prefixes: Iterable[str]) -> str:
    """SQL text of :func:`code_starts_with_any` over the column named ``code``.

    Building a predicate as text costs one parse instead of one gateway call
    per operator, which matters when many cohorts are evaluated together.
    """
    terms = []
    for prefix in prefixes:
        p = prefix.upper()
        digits = _leading_digits(p)
        if digits == p:
            terms.append(f"startswith(`{code}`, {sql_string(p)})")
        elif digits:
            terms.append(
                f"(startswith(`{code}`, {sql_string(digits)}) AND startswith(upper(`{code}`), {sql_string(p)}))"
            )
        else:
            terms.append(f"startswith(upper(`{code}`), {sql_string(p)})")
    return "(" + " OR ".join(terms) + ")" if terms else "false"


def code_starts_with_any(code: Column | str, prefixes: Iterable[str]) -> Column:
    """True when the upper-cased code starts with any upper-cased prefix.

    Letter case is ignored, so ``0501013b0...`` matches ``0501013B0``. Each
    test is also ANDed with a plain ``startswith`` on the prefix's leading
    digits: digits have no case, so the result is unchanged, but that part
    is pushed down to Parquet scans and lets row groups be skipped.
    """
    col = _col(code)
    upper = F.upper(col)
    terms = []
    for prefix in prefixes:
        p = prefix.upper()
        term = upper.startswith(p)
        digits = _leading_digits(p)
        if digits and digits != p:
            term = col.startswith(digits) & term
        elif digits == p:
            term = col.startswith(p)
        terms.append(term)
    if not terms:
        return F.lit(False)
    out = terms[0]
    for term in terms[1:]:
        out = out | term
    return out
