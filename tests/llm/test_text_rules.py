"""Shared lines, quality rules and source mixing against plain Python versions."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopkeep.llm.line_dedup import drop_shared_lines
from shopkeep.llm.mixing import mix_sources, source_targets
from shopkeep.llm.quality_rules import POLICIES, ablations, passes, rule_ledger

BOILER = "All rights reserved, Example Ltd"
SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, `key` string"
ROWS = [
    (1, f"first\n{BOILER}\nend", "en", "a", "x", "k"), (2, f"  {BOILER.upper()}\t\n{BOILER}", None, "a", None, None),
    (3, f"{BOILER}\n\n{BOILER}", "en", None, "x", "k"), (4, None, None, None, None, None), (5, "", "en", "b", "", ""),
    (6, "short\nshort", "en", "b", "", ""), (7, "short", "en", "b", "", ""), (8, "short", "en", "b", "", ""),
    (9, "É" * 25, "fr", "c", "", ""), (10, "é" * 25 + "\n" + "É" * 25, "fr", "c", "", ""), (11, "É" * 25 + "\r", "fr", "c", "", ""),
    (12, "one two three four five six seven " * 4, "en", "c", "", ""), (13, "a " * 20000, "en", "c", "", "")]


def _lines(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_stay_in_the_last_document_only(spark):
    got = drop_shared_lines(spark.createDataFrame(ROWS, SCHEMA))
    assert got.columns == ["doc_id", "text", "lang", "source", "key", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == _lines(ROWS)


def test_shared_lines_of_repeated_rows_and_missing_ids(spark):
    rows = [(None, BOILER), (None, BOILER), (7, BOILER), (7, BOILER)]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (0, ""), (7, BOILER), (7, BOILER)]


def _measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    full = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(covered))


def test_quality_measurements(spark):
    got = rule_ledger(spark.createDataFrame(ROWS, SCHEMA)).withColumn("kept", passes("base-1")).collect()
    for row, source in zip(sorted(got, key=lambda r: r.doc_id), ROWS):
        want = _measured(source[1])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.kept == (want[0] >= 10 and 100 * want[4] <= 20 * want[0])


def test_ablations_count_from_the_bits(spark):
    ledger = rule_ledger(spark.createDataFrame(ROWS, SCHEMA)).select("failed_rules")
    bits = [r.failed_rules for r in ledger.collect()]
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in ablations(ledger).collect()}
    rules = POLICIES["prose-1"]
    assert got == {rule: (sum(b >> i & 1 for b in bits), sum(b == 1 << i for b in bits)) for i, rule in enumerate(rules)}


def test_targets_stop_at_the_copies_allowed(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 5, None: 40, "e": 0}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    order = ["a", "b", "c", "d", "e", None]
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}
    left, open_, want = sum(sizes.values()), set(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        for s in over or open_:
            want[s] = 3 * sizes[s] if over else share * weight[s]
        left, open_ = left - sum(3 * sizes[s] for s in over), open_ - (over or open_)
    assert got == pytest.approx(want)


def test_mix_reaches_its_targets_again_and_again(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 2 > 0, F.lit("mid")).alias("source"),
                                    (F.col("id") * 7919 % 300).alias("size"), F.lit(1).alias("copies"))
    docs = docs.union(docs.where("doc_id < 0")).union(spark.createDataFrame([(None, "big", None, 0)], "doc_id long, source string, size long, copies int"))
    got = mix_sources(docs, "size").collect()
    assert len(got) == 6001 and max(r.copies for r in got) <= 3
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += (r.size or 0) * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 150 for s in target)
    again = mix_sources(docs.repartition(7), "size").collect()
    assert sorted((r.doc_id or -1, r.copies) for r in got) == sorted((r.doc_id or -1, r.copies) for r in again)


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "x").otherwise("y").alias("source"), F.lit(10).alias("size"),
                                    F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("likes"))
    got = mix_sources(docs, "size", weights=(1, 1), share=0.5, appeal="likes").groupBy("likes").agg(F.sum("copies").alias("n")).collect()
    n = {r.likes: r.n for r in got}
    assert n[3.0] + n[1.0] == pytest.approx(2000, abs=2) and n[3.0] / n[1.0] == pytest.approx(3, rel=0.2)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, size long")
    assert drop_shared_lines(none).count() == rule_ledger(none).count() == mix_sources(none, "size").count() == 0
