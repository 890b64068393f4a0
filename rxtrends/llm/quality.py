"""Quality rules whose thresholds come with a bound on how many good texts they reject."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtrends.llm.texts import as_bytes, map_rows, stored, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What each rule measures, all rising with doubt: shares and lengths of a text's counts.
#: Without words there is nothing to measure: the result is null, which counts as 1.
MEASURES = {
    "repetition": "n_repeat_words / nullif(n_words, 0)",
    "repeated_lines": "n_dup_lines / (n_dup_lines + nullif(n_words, 0))",
    "symbols": "n_symbols / nullif(word_chars, 0)",
    "long_words": "1 - 1 / (word_chars / nullif(n_words, 0))",
    "short_words": "1 / (word_chars / nullif(n_words, 0))",
    "few_words": "1 / nullif(n_words, 0)",
}
#: Thresholds are tried at these steps of a measure, which lies between 0 and 1.
STEPS = 1000


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """:data:`COUNTS` of one UTF-8 text. A word is a run without ASCII white space."""
    words = word_hashes(text)
    joined = b"".join(text.split())
    chars = len(joined) - _continuations(joined)
    symbols = sum(map(joined.count, (bytes([s]) for s in SYMBOLS)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = window_hashes(words, 5)
    repeated = np.zeros(len(words) + 1, np.int32)
    if len(runs):
        _, code, count = np.unique(runs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(count[code] > 1)
        np.add.at(repeated, starts, 1)
        np.add.at(repeated, np.minimum(starts + 5, len(words)), -1)
    covered = int((np.cumsum(repeated[:-1]) > 0).sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), covered


def _continuations(data: bytes) -> int:
    """Bytes of UTF-8 that do not begin a character."""
    return int(((np.frombuffer(data, np.uint8) & 0xC0) == 0x80).sum())


def count_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str | None = None
) -> DataFrame:
    """``id, stratum`` and :data:`COUNTS` per row of ``docs``; null text counts as empty."""
    stratum = F.col(stratum_column).cast("string") if stratum_column else F.lit(None).cast("string")
    texts = docs.select(F.col(id_column).alias("id"), stratum.alias("stratum"), F.col(text_column).alias("text"))

    def count(batch: dict):
        for key, stratum, text in zip(batch["id"].to_pylist(), batch["stratum"].to_pylist(), as_bytes(batch["text"])):
            yield key, stratum, *text_counts(text)

    return map_rows(texts, count, "id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def allowed_rejections(total: int, risk: float, doubt: float) -> int:
    """Most rejections among ``total`` good texts that prove a rate of ``risk`` at most, -1 if none do.

    The exact binomial (Clopper-Pearson) bound: if the true rate were above
    ``risk``, so few rejections would occur with probability ``doubt`` at most.
    """
    tail = 0.0
    for k in range(total + 1):
        tail += math.exp(
            math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(risk) + (total - k) * math.log1p(-risk)
        )
        if tail > doubt:
            return k - 1
    return total


def _step(measure: str) -> Column:
    return F.floor(F.coalesce(F.expr(measure), F.lit(1.0)) * STEPS).cast("int")


def _reached(labelled: DataFrame, stratum: str, label: str) -> dict[tuple[str, str], np.ndarray]:
    """``(stratum, rule) -> table``: how many good and bad texts lie at or above each step of the rule's measure."""
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), _step(m).alias("step")) for n, m in MEASURES.items())))
    counted = labelled.select(stratum, label, rules.alias("r")).groupBy(stratum, "r.rule", "r.step").agg(
        F.sum(F.col(label).cast("long")).alias("good"), F.count("*").alias("n")
    )
    found: dict[tuple[str, str], np.ndarray] = {}
    for row in counted.collect():
        table = found.setdefault((row[0], row["rule"]), np.zeros((STEPS + 1, 2), np.int64))
        table[min(max(row["step"], 0), STEPS)] += (row["good"], row["n"] - row["good"])
    return {key: table[::-1].cumsum(0)[::-1] for key, table in found.items()}


def fit_cutoffs(
    labelled: DataFrame, stratum: str = "stratum", label: str = "good", risk: float = 0.05, doubt: float = 0.05
) -> dict[tuple[str, str], int]:
    """Cutoffs ``(stratum, rule) -> step`` from rows with :data:`COUNTS`, a stratum and a 0/1 label.

    A text is rejected by a rule if its measure lies at or above the cutoff.
    With probability ``1 - doubt`` every cutoff rejects at most a share ``risk``
    of its stratum's good texts, all rules together: risk and doubt are split
    evenly over the rules, and doubt over the strata too (Bonferroni). A rule's
    cutoffs are nested, so testing them from the mildest on until one fails
    needs no further correction, and any that passes may be taken.

    Rules are added one after another, the most useful first, each judged by the
    texts that the earlier ones leave. Rejecting a share of the good texts costs
    ten times what rejecting the same share of the bad ones gains. A rule takes
    the cutoff that gains most, the mildest of equals, so it goes no further
    than the bad texts that it is there for. One that gains nothing, or has too
    few labels to prove its bound, gets no cutoff.

    Labels are counted on the cluster, once for each rule added to a stratum;
    what comes back has at most ``STEPS + 1`` rows per rule and stratum.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    every = left = _reached(labelled, stratum, label)
    strata = len({s for s, _ in every})
    provable = {
        key: table[:, 0] <= allowed_rejections(int(table[0, 0]), risk / len(MEASURES), doubt / len(MEASURES) / strata)
        for key, table in every.items()
    }
    cutoffs: dict[tuple[str, str], int] = {}
    while True:
        best: dict[str, tuple[int, str, int]] = {}
        for key in sorted(left.keys() - cutoffs.keys(), key=str):
            (n_good, n_bad), (good, bad) = every[key][0].tolist(), left[key].T
            gain = np.where(provable[key], bad * n_good - 10 * good * n_bad, 0)[1:]
            step = STEPS - int(np.argmax(gain[::-1]))
            if gain[step - 1] > best.get(key[0], (0,))[0]:
                best[key[0]] = int(gain[step - 1]), key[1], step
        if not best:
            return cutoffs
        cutoffs |= {(s, rule): step for s, (_, rule, step) in best.items()}
        left = _reached(labelled.where(F.size(failed_rules(cutoffs, F.col(stratum))) == 0), stratum, label)


def failed_rules(cutoffs: dict[tuple[str, str], int], stratum: Column) -> Column:
    """Names of the rules that reject a text with :data:`COUNTS`."""
    tests = []
    for rule, measure in MEASURES.items():
        of = [F.when(stratum.eqNullSafe(F.lit(s)), F.lit(c)) for (s, r), c in cutoffs.items() if r == rule]
        if of:
            tests.append(F.when(_step(measure) >= F.coalesce(*of), F.lit(rule)))
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")


def base_failed() -> Column:
    """Texts too short or too repetitive to be of use, whatever the labels say."""
    return F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")


def judge(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    label_column: str = "quality",
    risk: float = 0.05,
    doubt: float = 0.05,
) -> DataFrame:
    """``id``, :data:`COUNTS`, ``base_failed``, ``failed_rules`` and ``kept`` per row of ``docs``.

    Cutoffs are fitted on the labelled texts that pass the base rules (see
    :func:`fit_cutoffs`). Null texts count as empty and fail. Rows with a null
    stratum form one of their own; those of a stratum without labels meet the
    base rules only.
    """
    counts = stored(count_texts(docs, id_column, text_column, stratum_column), "text-counts")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("good")).where("good is not null")
    labelled = stored(counts.where(~base_failed()).join(known, "id"), "labelled-counts")
    cutoffs = fit_cutoffs(labelled, "stratum", "good", risk, doubt)
    judged = counts.withColumns({"base_failed": base_failed(), "failed_rules": failed_rules(cutoffs, F.col("stratum"))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
