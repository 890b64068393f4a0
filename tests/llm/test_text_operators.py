"""Text operators against plain versions on small made-up rows, odd ones included."""

import os
import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxtrends.llm import bpe, fingerprints, language_model, packing, personal_data, quality, secret_scan, toxicity
from rxtrends.llm.line_dedup import drop_repeated_lines

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
#: Made-up texts: null, empty, blank, long, repeated and with characters outside ASCII.
TEXTS = [
    None, "", " \n\t", "word", "Größe: 5 µg – ñandú!\r\n\x85 x", "a" * 5000, "ab" * 700 + " " * 300 + "=-" * 400,
    "one two three four five six seven eight nine ten eleven", "one two three four five " * 9, "🙂🙂 don't we'll   \n\n  x",
    "the <|endoftext|> marker", "same text", "same text",
]
SCHEMA = "doc_id long, text string, id string, spans int, lang string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "en" if i % 2 else None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS)


def test_byte_pairs_match_the_library_and_decode_to_the_text(docs):
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    found = {r.id: r for r in bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].ids == plain.encode_ordinary(text or "")
        assert bytes(found[i].text) == (text or "").encode()


def test_long_words_are_encoded_in_blocks():
    import tiktoken

    ranks = bpe.read_ranks(RANKS)
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    texts = ["".join(pick.choices(letters, k=20_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "acgt", "\u4e00\u4e8c\u4e09\u56db")]
    texts += ["abc" * 3001, "thetion" * 999 + "t", "aab" * 2000 + "a" * 99, "=-" * 2003, "🙂" * 700]
    texts.append(" ".join("".join(pick.choices("etaoin", k=pick.randrange(190, 700))) for _ in range(40)))
    for text, ids in zip(texts, bpe.BytePairs(ranks).encode(texts).to_pylist()):
        assert ids == plain.encode_ordinary(text)


def test_packing_leaves_no_gaps_and_few_sequences(docs):
    rows = packing.pack(packing.token_pieces(docs, RANKS, capacity=64), capacity=64).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(bins) <= -(-sum(r.length for r in rows) // 64) + 1
    tokens = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(tokens.get(r.id, []))
        tokens.setdefault(r.id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert tokens[0] == tokens[1] == [0] and 50256 in tokens[10]


def test_fullest_bin_equals_trying_every_choice():
    pick = random.Random(2)
    for _ in range(60):
        lengths = [pick.randrange(1, 30) for _ in range(9)]
        best, longest = 0, max(lengths)
        rest = sorted(lengths)[:-1]
        for mask in range(1 << len(rest)):
            total = longest + sum(x for i, x in enumerate(rest) if mask >> i & 1)
            best = max(best, total if total <= 40 else 0)
        chosen = packing.fullest_bin(np.bincount(lengths, minlength=41), 40)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(n <= lengths.count(k) for k, n in chosen.items())


def test_secrets(spark):
    # Made-up credentials.
    texts = ['x PassWord = "abcd1234", token:short API_KEY: abcdefgh', "AKIA" + "Z9" * 6 + " AKIA1", "f" * 32 + " é " + "0a" * 20]
    found = [[tuple(s) for s in r.spans] for r in secret_scan.find_secrets(table(spark, [*texts, None])).orderBy("id").collect()]
    assert found == [
        [("assign", 2, 22), ("assign", 37, 54)], [("access", 0, 16)], [("hex", 0, 32), ("hex", 35, 75)], [],
    ]


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert secret_scan.trigram_query("[0-9a-f]+") == secret_scan.EVERY
    assert secret_scan.trigram_query("(abc|x?def)g+") == {frozenset({"abc"}), frozenset({"def"})}
    assert secret_scan.trigram_query("(abcd)*ef") == secret_scan.EVERY


def test_personal_data_and_revealing_terms(spark):
    # Made-up people, addresses and numbers. "Quorlin" stands next to one address only.
    texts = [f"{a} {b} Quorlin q.lin@mail.example {c} {d}." for a, b, c, d in ("abcd", "efgh", "ijkl", "mnop")]
    texts = [re.sub(r"\b([a-p])\b", r"word\1", t) for t in texts] + ["Quorlin was here", "é 10.0.0.255 and 10.0.0.256"]
    texts += ["card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+44 (0)20 7946 0958.", None, "", "plain words " * 400]
    docs = table(spark, texts)
    spans = {r.id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [s[0] for s in spans[0]] == ["email", "term"] and spans[4] == [("term", 0, 7)]
    assert spans[5] == [("ip", 2, 12)] and spans[6] == [("card", 5, 24)] and spans[7] == [("phone", 0, 19)]
    assert spans[8] == spans[9] == spans[10] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == "worda wordb [term] [email] wordc wordd." and clean[8] is None and clean[4] == "[term] was here"


def test_terms_anywhere_in_the_line_are_weighed_but_copies_are_not(spark):
    # Made-up people and numbers. "Xu" stands far from a number; "Zorblat" is in copies of one line, each with a change.
    pick = random.Random(8)
    usual = ["".join(pick.choice("aeioulnrst") for _ in range(5)) for _ in range(400)]
    texts = [" ".join(pick.choices(usual, k=30)) for _ in range(300)]
    texts += [" ".join(["Xu", *pick.choices(usual, k=14), "+44 20 7946 0958", *pick.choices(usual, k=9)]) for _ in range(4)]
    copy = ["Zorblat", *pick.choices(usual, k=30), "+44 20 7946 0123"]
    texts += [" ".join([*copy[:i], "changed", *copy[i + 1 :]]) for i in (5, 12, 19, 28)]
    docs = table(spark, texts)
    terms = personal_data.revealing_terms(docs, personal_data.find_entities(docs)).collect()
    assert [r.term for r in terms] == ["xu"]


def test_places_of_many_matches(spark):
    # Made-up addresses.
    text = "\n".join(f"é{i} made.up{i}@mail.example" for i in range(3000))
    (found,) = personal_data.find_entities(table(spark, [text])).collect()
    emails = [e for e in found.entities if e.kind == "email"]
    assert [text[e.start : e.end] for e in emails] == [f"made.up{i}@mail.example" for i in range(3000)]
    assert emails[-1].before == "é2999 " and emails[0].after == ""


def test_overlapping_spans_are_replaced_whole(spark):
    # A made-up number and address; a term may begin, end or lie inside an address, or reach over its end.
    text = "+44 20 7946 0958 quorlin.x7@mail.example, x"
    phone, email = ("phone", 0, 16), ("email", 17, 40)
    cases = [[phone, email, ("term", a, b)] for a, b in ((17, 24), (28, 32), (33, 40), (33, 41))] + [[("term", 17, 24), ("term", 20, 27)]]
    rows = spark.createDataFrame([(i, text, c) for i, c in enumerate(cases)], "i int, text string, spans array<struct<kind string, start long, end long>>")
    clean = [r[0] for r in rows.orderBy("i").select(personal_data.redacted(F.col("text"), F.col("spans"))).collect()]
    assert clean == ["[phone] [email], x"] * 3 + ["[phone] [email] x", "+44 20 7946 0958 [term]@mail.example, x"]


def test_repeated_lines(spark):
    line = "A line that many documents share"
    texts = [line, f"x\n {line.upper()} \ny", f"{line}\n{line}", "é short\né short", None, "é short", "é short"]
    found = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert [found[i].text for i in range(7)] == ["", "x\ny", f"{line}\n{line}", "é short\né short", None, "é short", "é short"]
    assert found[1].spans == 1


def test_quality_counts_and_safe_cutoffs(spark, docs):
    assert quality.text_counts("a b c d e x a b c d e\n#é\n#é\n\n".encode()) == (13, 15, 2, 1, 10)
    assert quality.allowed_rejections(10, 0.01, 0.05) == -1
    most = quality.allowed_rejections(1000, 0.05, 0.05)
    chance = [comb(1000, k) * 0.05**k * 0.95 ** (1000 - k) for k in range(60)]
    assert sum(chance[: most + 1]) <= 0.05 < sum(chance[: most + 2])
    rows = [("s", i % 2, 50, 250 if i % 2 else 60, 0, 0, 0) for i in range(6000)]
    known = spark.createDataFrame(rows, "stratum string, good int, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    cutoffs = quality.fit_cutoffs(known)
    assert ("s", "short_words") in cutoffs and ("s", "repetition") not in cutoffs
    kept = known.where(F.size(quality.failed_rules(cutoffs, F.col("stratum"))) == 0)
    assert kept.agg(F.min("good"), F.count("*")).first() == (1, 3000)
    labels = spark.createDataFrame([(7, 1), (3, 0)], "doc_id long, quality int")
    judged = {r.id: r.kept for r in quality.judge(docs, labels).collect()}
    assert judged[7] and not judged[0] and len(judged) == len(TEXTS)


def test_quality_rules_stop_where_their_bad_texts_do(spark):
    # Bad texts are full of symbols, and their words are a little long; so are those of some good texts.
    rows = [("s", 1, 50, 250 + i % 40, i % 3, 0, 0) for i in range(8000)]
    rows += [("s", 0, 50, 285, 60 + i % 9, 0, 0) for i in range(600)]
    known = spark.createDataFrame(rows, "stratum string, good int, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    assert quality.fit_cutoffs(known) == {("s", "symbols"): 60 * quality.STEPS // 285}


def test_texts_without_words_are_judged_next_to_fitted_cutoffs(spark):
    # Made-up texts: the bad ones are full of symbols, so a cutoff is found for their language.
    texts = [" ".join(f"word{j}" if i % 5 else f"#$*|{j}" for j in range(i, i + 12)) for i in range(2000)]
    rows = [(i, text, "en", int(i % 5 > 0)) for i, text in enumerate(texts)]
    rows += [(2000 + i, text, "en", None) for i, text in enumerate((None, "", " \n\t"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = {r.id: r for r in quality.judge(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    assert len(judged) == 2003 and any(r.failed_rules for r in judged.values() if not r.base_failed)
    assert all(judged[i].base_failed and not judged[i].kept and judged[i].n_words == 0 for i in range(2000, 2003))


def test_fingerprints_follow_content_not_offset(docs):
    pick = random.Random(4)
    text = " ".join("".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(60)).encode()
    own, moved, other = fingerprints.fingerprints([text, b"zzz-" + text, text[::-1]])
    assert fingerprints.likeness(own, moved) > 0.9 > 0.1 > fingerprints.likeness(own, other)
    rows = {r.id: r for r in fingerprints.compare_with_successors(docs).collect()}
    assert len(rows) == len(TEXTS) and rows[12].near_next == 1.0 and rows[11].fingerprint == rows[12].fingerprint
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        third = len(text) // 3
        assert rows[i].edited == text[: len(text) - third] + after[:third]


def test_toxicity_finds_changed_insults_in_unseen_texts(spark):
    pick = random.Random(5)
    # Made-up words; "grumblefink" and "snotwaffle" play the insults.
    plain = ["".join(pick.choice("aeioulnrst") for _ in range(6)) for _ in range(300)]
    rows = []
    for i in range(400):
        words = pick.choices(plain, k=30)
        if i % 4 == 0:
            words[3:3] = ["grumblefink", "snotwaffle"] if i % 5 else ["grum-blefink", "snotwafffle"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("id") % 5 == 0).collect()
    right = [(r.score >= 0.5) == (r.id % 4 == 0) for r in found if r.held_out and r.id < 900]
    assert np.mean(right) > 0.95
    assert all(r.score < 0.5 for r in found if r.id >= 900) and len(found) == 402


def test_language_model_counts_and_learns_order(spark):
    pick = random.Random(6)
    texts = [" ".join(f"{w} {w}x" for w in pick.choices("ABCDEFGH", k=40)) for _ in range(300)] + [None, "", "never"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.id: r for r in language_model.score_texts(docs, F.col("id") % 7 == 2).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 7 != 2 for w in words)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert found[i].train_tokens == total and found[i].base_score == pytest.approx(base)
    held = [r for i, r in found.items() if i % 7 == 2 and i < 300]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_empty_tables(spark):
    docs = table(spark, []).withColumn("quality", F.lit(1)).withColumn("toxic", F.lit(1))
    results = [
        bpe.decode(bpe.encode(docs, RANKS), RANKS),
        packing.pack(packing.token_pieces(docs, RANKS)),
        secret_scan.find_secrets(docs),
        personal_data.redact(docs),
        drop_repeated_lines(docs),
        quality.judge(docs, docs),
        fingerprints.compare_with_successors(docs),
        toxicity.score_toxicity(docs, docs, F.col("id") % 5 == 0),
        language_model.score_texts(docs, F.col("id") % 7 == 2),
    ]
    assert [r.count() for r in results] == [0] * len(results)
