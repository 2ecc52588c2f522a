"""Repeated passages, near duplicates and suffix order against brute force."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from shopkeep.llm import repeated_passages
from shopkeep.llm.induced_sorting import sorted_suffixes
from shopkeep.llm.repeated_passages import drop_repeated_passages
from shopkeep.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_fingerprints


def _shared(a, b, cap):
    n = 0
    while n < cap and n < len(a) and n < len(b) and a[n] == b[n]:
        n += 1
    return n


@pytest.mark.parametrize("memory, names", [(50, 2), (1 << 20, 1 << 20)])
def test_suffixes_in_order_with_common_prefixes(memory, names):
    rng = random.Random(memory)
    for _ in range(150):
        word = [rng.randrange(1, rng.choice([3, 6, 21])) for _ in range(rng.randrange(1, 60))] * rng.randrange(1, 3)
        text, cap = [*word, 0], rng.choice([4, 12, 200])
        found = list(sorted_suffixes(np.array(text, np.uint16), cap, memory, names))
        places = [int(p) for part, _ in found for p in part]
        common = [int(c) for _, part in found for c in part]
        assert sorted(places) == list(range(len(word)))
        for a, b, n in zip(places, places[1:], common[1:]):
            assert text[a:a + cap] >= text[b:b + cap] and n == _shared(text[a:], text[b:], cap)


def _cut(rows, window):
    seen = {}
    for _, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - window + 1):
            seen[data[at:at + window]] = seen.get(data[at:at + window], 0) + 1
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - window + 1):
            if seen[data[at:at + window]] > 1:
                gone[at:at + window] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((doc_id, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_runs, shard_bytes", [(20_000, 8 << 20), (20_000, 1), (1, 8 << 20)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, shard_runs, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_RUNS", shard_runs)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefghé", k=rng.randrange(2, 9))) for _ in range(n))
    passage, other = words(60), words(40)
    rows = [(i, f"{words(20)} {passage[:rng.randrange(150, 330)]} {words(10)}") for i in range(12)]
    rows += [(20, other), (21, other), (22, other), (22, other), (None, other + "x"), (23, None), (24, ""), (25, "pattern " * 60),
             (26, "z" * 700), (27, "ab" * 104), (28, words(15) + "\0" + passage), (29, words(3000))]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r)[:4] + (bytes(r.kept),) for r in got.collect()), key=str) == _cut(rows, 200)


def test_shards_hold_whole_seeds_and_stay_small(monkeypatch):
    rng, sizes, sort = random.Random(7), [], repeated_passages.repeated_windows
    monkeypatch.setattr(repeated_passages, "repeated_windows", lambda runs, window: sizes.append(sum(map(len, runs))) or sort(runs, window))
    rows = []
    for seed in range(60):
        shared = rng.randbytes(30)
        rows += [(seed, run, bytes([run]) * 5 + shared + bytes([run]) * 5) for run in range(rng.randrange(2, 9))]
    rows = pd.DataFrame(rows, columns=["seed", "run", "segment"])
    batches = [rows[at:at + 7] for at in range(0, len(rows), 7)]
    found = pd.concat(repeated_passages._in_shards(20, 1000)(iter(batches)))
    assert max(sizes) <= 1000 and sum(sizes) == rows["segment"].map(len).sum()
    assert [tuple(row) for row in found.to_numpy()] == [(seed, run, 5, 15) for seed, run in zip(rows["seed"], rows["run"])]


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.choice("red green blue one two Three four É ß".split()) + str(rng.randrange(99)) for _ in range(300)]
    rows = [(100 - i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \t"), (203, "two words"), (204, "TWO  words"), (205, "x"), (7, "x"), (None, "x"), (206, "y " * 5000)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {doc_id: _fingerprint(text) for doc_id, text in rows}
    assert {r.doc_id: r.fp % (1 << 64) for r in got} == prints
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            near = [group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] is not None]
            group[a] = min(near)
    assert {r.doc_id: r.component_id for r in got} == group


def test_near_fingerprints_find_every_pair_of_a_dense_ball(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(63) for _ in range(300)}
    for value in list(values)[:100]:
        values.add(value ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(3, 6))))
    found = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    linked = {frozenset((r.a, r.b)) for r in found}
    assert linked == {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4}


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e", "u"), (1, "A b c d e", "v"), (2, "other words stand here now", None)], "doc_id long, text string, fp string")
    assert {tuple(r) for r in drop_near_duplicates(docs).collect()} == {(1, "A b c d e", "v"), (2, "other words stand here now", None)}
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    assert drop_repeated_passages(docs.limit(0)).count() == 0
