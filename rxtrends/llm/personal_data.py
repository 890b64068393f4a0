"""Personal data in texts, and the terms that would give it away.

Addresses and numbers are found by patterns. Other words can disclose them all
the same: a name that stands next to one e-mail address wherever it occurs is
as good as the address. Co-occurrence counts over the whole corpus measure how
much a term tells about an entity, and terms that tell too much go as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtrends.llm.texts import possibly_among, stored

_EMAIL = "A-Za-z0-9._%+-"
#: Patterns of the basic kinds. Matches begin where a run of fitting characters does, and
#: repeats give nothing back, so that a long run without a match is read only once.
PATTERNS = {
    "email": rf"(?:(?<![{_EMAIL}])|\G)[{_EMAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: What is no word of an entity's context: the other entities in it.
_OTHERS = "|".join([PATTERNS["email"], PATTERNS["ip"], PATTERNS["phone"], r"[0-9](?:[\x20-]?[0-9]){12,}+"])
_FIELDS = ("start", "end", "value", "before", "after")
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BETWEEN_WORDS), lambda word: F.char_length(word) > 1)


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, also where lambdas within use it for each of their elements."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _running_sums(numbers: Column, size: int = 256) -> Column:
    """The sum of ``numbers`` up to each of them; as arrays are copied at every step, by runs of ``size``."""
    zero = F.lit(0).cast("bigint")

    def sums(some: Column) -> Column:
        return F.aggregate(some, F.array(zero), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def added(runs: Column) -> Column:
        totals = F.transform(runs, lambda run: F.aggregate(run, zero, lambda total, n: total + n))
        return _let(
            sums(totals),
            lambda before: F.flatten(
                F.transform(runs, lambda run, i: F.transform(F.slice(sums(run), 2, size), lambda n: n + F.get(before, i)))
            ),
        )

    def split(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(size))
        return _let(F.transform(starts, lambda i: F.slice(numbers, i, size)), added)

    return _let(numbers, split)


def _matches(text: Column, pattern: Column) -> Column:
    """All matches with ``start``, ``end``, ``value`` and the text of its line ``before`` and ``after``, up to the next ones."""
    empty = F.expr("cast(array() as array<struct<start: bigint, end: bigint, value: string, before: string, after: string>>)")

    def located(found: Column) -> Column:
        values, pieces = found["values"], found["pieces"]
        lengths = F.transform(
            values, lambda value, i: (F.char_length(F.get(pieces, i)) + F.char_length(value)).cast("bigint")
        )

        def match(value: Column, i: Column, ends: Column) -> Column:
            return F.struct(
                (F.get(ends, i) - F.char_length(value)).alias("start"),
                F.get(ends, i).alias("end"),
                value.alias("value"),
                F.substring_index(F.get(pieces, i), "\n", -1).alias("before"),
                F.substring_index(F.get(pieces, i + 1), "\n", 1).alias("after"),
            )

        placed = _let(_running_sums(lengths), lambda ends: F.transform(values, lambda value, i: match(value, i, ends)))
        return F.when(F.size(values) > 0, placed).otherwise(empty)

    both = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("pieces"))
    return _let(both, located)


def find_entities(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, entities`` per row of ``docs``: matches of :data:`PATTERNS` with their ``kind``, by kind and start.

    Matches of a kind are the leftmost ones that do not overlap; those that fail
    its checks (number of digits, check digit, parts up to 255) are left out.
    Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def of_kind(kind: str, pattern: str) -> Column:
        found = F.filter(_matches(text, F.lit(pattern)), lambda m: _valid(kind, m["value"]))
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), *(m[c].alias(c) for c in _FIELDS)))

    return docs.select(
        F.col(id_column).alias("id"), F.concat(*(of_kind(k, p) for k, p in PATTERNS.items())).alias("entities")
    )


def revealing_terms(
    docs: DataFrame, entities: DataFrame, text_column: str = "text", threshold: float = 0.95, doubt: float = 0.05
) -> DataFrame:
    """``term, disclosure``: words that tell more than ``threshold`` of what identifies some entity.

    ``disclosure`` is the pointwise mutual information of term and entity as a
    share of the entity's own information: 1 if the term occurs in the entity's
    lines only, 0 if it says nothing. Every word of those lines is weighed. It
    counts if words spread by chance would meet an entity as often with
    probability ``doubt`` at most, among all words and entities (Chernoff's
    bound). Lines are told apart by the lowest and by the highest hash of their other
    words, and the smaller number of different ones is taken, so exact copies
    prove nothing and those with few changes little. Many changed copies of one
    passage can still make its rare words count; drop near-copies first.
    """
    line = F.regexp_replace(F.concat_ws("\n", "e.before", "e.after"), _OTHERS, "\n")
    near = entities.select(F.explode("entities").alias("e")).select(
        F.xxhash64("e.kind", "e.value").alias("entity"), _words(line).alias("terms")
    )
    known = near.groupBy("entity").agg(F.count("*").alias("n_entity"), F.sum(F.size("terms")).alias("n_near"))
    known = stored(known, "known")
    n_entities = known.count()
    if not n_entities:
        return entities.sparkSession.createDataFrame([], "term string, disclosure double")

    words = docs.select(F.explode(_words(F.col(text_column))).alias("term")).groupBy("term").count()
    words = stored(words, "words")
    total, n_words = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    hashes = F.array_sort(F.transform(F.array_distinct("terms"), lambda term: F.xxhash64(term)))
    near = near.select("entity", hashes.alias("h"), F.explode("terms").alias("term")).withColumn("own", F.xxhash64("term"))

    def other(first: int, second: int) -> Column:
        found = F.try_element_at("h", F.lit(first))
        return F.coalesce(F.when(found != F.col("own"), found).otherwise(F.try_element_at("h", F.lit(second))), F.lit(0))

    pairs = near.select("entity", "term", other(1, 2).alias("low"), other(-1, -2).alias("high")).groupBy("entity", "term").agg(
        F.count("*").alias("n_both"), F.least(F.countDistinct("low"), F.countDistinct("high")).alias("n")
    )
    pairs = pairs.join(known, "entity").withColumn("share", F.col("n_near") / F.lit(float(total)))
    # Of all words, one that occurs nowhere else has the least chance to be here as often.
    limit = math.log(doubt) - math.log(max(n_words, 1) * n_entities)
    pairs = pairs.where(F.col("n") * F.log("share") <= limit).join(words, "term")
    # Words between two entities are in the contexts of both, but occur once.
    pairs = pairs.withColumns({c: F.least(c, "count") for c in ("n_both", "n")})
    away = F.col("count") - F.col("n")
    chance = F.col("n") * F.log(F.col("share") * F.col("count") / F.col("n")) + F.when(
        away > 0, away * F.log((1 - F.col("share")) * F.col("count") / away)
    ).otherwise(0.0)
    more = F.col("n") > F.col("share") * F.col("count")
    told = 1 + F.log(F.col("n_both") / F.col("count")) / F.log(F.lit(float(total)) / F.col("n_entity"))
    scored = pairs.where(more & (chance <= limit)).groupBy("term").agg(F.max(told).alias("disclosure"))
    return stored(scored.where(F.col("disclosure") > threshold), "terms")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits) -> DataFrame:
    """``id, spans`` per row of ``docs``: ``kind, start, end`` (characters, end exclusive) by kind and start.

    The kinds are those of :data:`PATTERNS`, then ``term`` for every occurrence
    of a revealing term (see :func:`revealing_terms`). Ids are expected to be
    unique; rows with a null id get no terms. Null and empty texts have no spans.
    """
    entities = stored(find_entities(docs, id_column, text_column), "entities")
    terms = revealing_terms(docs, entities, text_column, **limits)
    found = entities.select("id", _spans(F.col("entities")).alias("spans"))
    if terms.isEmpty():
        return found
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    held = texts.select("id", F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).join(terms, "term")
    held = held.groupBy("id").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("any"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), "any", F.lit(r")(?![\p{L}\p{N}])"))
    held = stored(held, "held-terms")
    some = possibly_among(texts, held).where("_maybe")
    places = some.join(held, "id").select("id", _spans(_matches(F.col("text"), pattern), "term").alias("more"))
    return found.join(places, "id", "left").select(
        "id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans")
    )


def _spans(matches: Column, kind: str | None = None) -> Column:
    return F.transform(
        matches, lambda m: F.struct((F.lit(kind) if kind else m["kind"]).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets.

    Overlapping spans are replaced as one, from the start of the first to the
    furthest end. It is named after the first that is not a ``term``, if any.
    """
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    # The span up to ``at`` stays open, and out of ``done``, until one begins behind it.
    first = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"), F.lit("").alias("kind"))

    def closed(state: Column) -> Column:
        return F.when(state["kind"] == "", state["done"]).otherwise(F.concat(state["done"], F.lit("["), state["kind"], F.lit("]")))

    def add(state: Column, span: Column) -> Column:
        start, end, kind = span["start"], span["end"], span["kind"]
        between = F.substring(text, (state["at"] + 1).cast("int"), (start - state["at"]).cast("int"))
        wider = F.struct(
            state["done"].alias("done"),
            F.greatest(state["at"], end).alias("at"),
            F.when(state["kind"] == "term", kind).otherwise(state["kind"]).alias("kind"),
        )
        after = F.struct(F.concat(closed(state), between).alias("done"), end.alias("at"), kind.alias("kind"))
        return F.when(start < state["at"], wider).otherwise(after)

    def rest(state: Column) -> Column:
        return F.concat(closed(state), F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(order, first, add, rest)).otherwise(text)


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits) -> DataFrame:
    """``docs`` with personal data and revealing terms replaced in their texts; all rows and columns stay."""
    found = stored(find_personal_data(docs, id_column, text_column, **limits).where(F.size("spans") > 0), "spans")
    marked = possibly_among(docs, found, id_column)
    found = found.select(F.col("id").alias("_found_id"), F.col("spans").alias("_spans"))
    some = marked.where("_maybe").join(found, F.col(id_column) == F.col("_found_id"), "left")
    text = F.when(F.col("_spans").isNull(), F.col(text_column)).otherwise(redacted(F.col(text_column), F.col("_spans")))
    return some.withColumn(text_column, text).select(*docs.columns).unionByName(
        marked.where("not _maybe").select(*docs.columns)
    )
