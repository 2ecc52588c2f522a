"""Benchmark leaks, secrets, classifiers and archives on small made-up rows."""

import base64
import bz2
import gzip
import io
import lzma
import os
import random
import tarfile
import zlib
from itertools import combinations
from urllib.parse import quote

import pytest

from shopkeep.llm import decontamination, secret_scan, warc
from shopkeep.llm.decontamination import MASKS, Passages, find_leaks
from shopkeep.llm.labelled import held_out
from shopkeep.llm.quality_model import score_quality, train_quality
from shopkeep.llm.secret_scan import find_secrets, scan_secrets
from shopkeep.llm.toxicity import score_toxicity, train_toxicity


def test_masks_fit_between_a_fifth_of_changed_words():
    for length in range(11, 21):
        for changed in combinations(range(length), length // 5):
            assert any(all(start + offset not in changed for offset in mask) for mask in MASKS for start in range(length - mask[-1]))


@pytest.mark.parametrize("length", range(2, 15))
def test_short_items_are_found_with_a_fifth_of_their_words_changed(length):
    item = [f"word{i}" for i in range(length)]
    passages = Passages([(7, " ".join(item)), (8, "another one of five words")])
    for n in range(length // 5 + 2):
        for changed in combinations(range(length), n):
            text = " ".join("other" if i in changed else word for i, word in enumerate(item))
            for around in (text, f"before {text} after"):
                assert [leak["item_id"] for leak in passages.leaks(around)] == [7] * (n <= length // 5)


@pytest.mark.parametrize("block_chars", [32 << 20, 200])
def test_leaks_with_changed_words(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(n)] for n in (40, 25, 15, 4)]
    changed = [w if i % 5 else "other" for i, w in enumerate(items[0])]
    spoilt = [w if i % 3 else "other" for i, w in enumerate(items[1])]
    noise = lambda: [word() for _ in range(30)]
    texts = [noise() + changed + noise(), noise() + spoilt, ["(" + w.upper() + ")," for w in items[2]], noise() + items[3], noise(), items[0][:12], items[1] + items[1]]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(90, None, "x"), (91, "", None)], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (None, "")], "item_id long, text string")
    got = {r.doc_id: [leak.item_id for leak in r.leaks] for r in find_leaks(docs, bench).collect()}
    assert got == {0: [0], 1: [], 2: [2], 3: [3], 4: [], 5: [], 6: [1], 90: [], 91: []}
    assert find_leaks(docs, bench.limit(0)).where("size(leaks) > 0").count() == 0


# The credentials below are made up for the tests.
PLAIN = 'password = "hunter2hunter2"'
WRAPPED = {
    "url": quote(PLAIN), "url twice": quote(quote(PLAIN)), "unicode": "".join(f"\\u{ord(c):04x}" for c in PLAIN),
    "base64": base64.b64encode(PLAIN.encode()).decode(), "packed": base64.b64encode(gzip.compress(PLAIN.encode())).decode(),
    "nested": quote(base64.b64encode(zlib.compress(base64.b64encode(PLAIN.encode()))).decode())}


@pytest.mark.parametrize("name", WRAPPED)
def test_wrapped_secrets_are_found_at_their_place(name):
    text = f"é x {WRAPPED[name]} end"
    found = find_secrets(text)["found"]
    assert [f["kind"] for f in found] == ["assign"] and not found[0]["plain"]
    assert 4 <= found[0]["start"] < found[0]["end"] <= len(text) - 4


@pytest.mark.parametrize("name", WRAPPED)
def test_a_wrapped_secret_that_stands_twice_is_found_twice(name):
    text = f"{WRAPPED[name]} and {WRAPPED[name]}\n{WRAPPED[name]}"
    found = find_secrets(text)["found"]
    assert len(found) == 3 and all(a["end"] <= b["start"] for a, b in zip(found, found[1:]))


def test_plain_secrets_and_near_misses(spark):
    rows = [(1, "api_key: ABCDEFGH, Token='1234567' secret=KK", "s"), (2, "AKIA" + "Z" * 12 + " AKIASHORT " + "0f" * 16 + "g", None),
            (3, None, None), (4, "", None), (5, "%zz \\u12 " + "A" * 5000 + "%25" * 300, None)]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.plain) for s in r.secrets] for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()}
    assert got == {1: [("assign", 0, 17, True)], 2: [("access", 0, 16, True), ("hex", 27, 59, True)], 3: [], 4: [], 5: []}


def _archive(text: bytes) -> bytes:
    """A tar file with made-up noise before and after ``text``."""
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w") as files:
        for name, data in (("a", random.Random(1).randbytes(3000)), ("b", text), ("c", random.Random(2).randbytes(3000))):
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            files.addfile(entry, io.BytesIO(data))
    return packed.getvalue()


@pytest.mark.parametrize("data", [
    gzip.compress(_archive(PLAIN.encode())), zlib.compress(f"caf\xe9 {PLAIN}".encode("latin-1")),
    gzip.compress(b"first ") + gzip.compress(PLAIN.encode()), bz2.compress(b"first ") + bz2.compress(PLAIN.encode()),
    lzma.compress(PLAIN.encode(), preset=9), lzma.compress(gzip.compress(PLAIN.encode()))],
    ids=["tar", "latin-1", "gzip members", "bzip2 streams", "xz preset 9", "packed twice"])
@pytest.mark.parametrize("width", [64, 76, 10**6])
def test_packed_layers_are_read_whole(data, width):
    token = base64.b64encode(data).decode()
    token = "\n".join(token[at:at + width] for at in range(0, len(token), width))
    found = find_secrets(f"key: {token}\nend of it")
    assert [(f["kind"], f["start"], f["end"]) for f in found["found"]] == [("assign", 5, 5 + len(token))]
    assert found["unread_layers"] == 0


def test_wrapped_text_and_broken_layers():
    text = base64.encodebytes(b"x" * 45 + b" " + PLAIN.encode() + b" and more words").decode()
    assert [(f["start"], f["end"]) for f in find_secrets(text)["found"]] == [(0, len(text) - 1)]
    half = base64.b64encode(gzip.compress(_archive(PLAIN.encode()))[:2000]).decode()
    assert find_secrets(half)["unread_layers"] == 1


def test_large_layers_are_read_to_their_end():
    line = "many words, é and more\n".encode()
    inner = base64.encodebytes(gzip.compress(_archive(PLAIN.encode())))
    for text in (PLAIN.encode(), inner):
        found = find_secrets(base64.b64encode(gzip.compress(line * ((70 << 20) // len(line)) + text + b"\n" + line, 1)).decode())
        assert [f["kind"] for f in found["found"]] == ["assign"] and found["unread_layers"] == 0


@pytest.mark.parametrize("step", [50, 333, 1000])
def test_pieces_cut_no_secret(monkeypatch, step):
    monkeypatch.setattr(secret_scan, "STEP", step)
    inner = base64.encodebytes(gzip.compress(_archive(PLAIN.encode())))
    for shift in range(0, 60, 7):
        for text in (PLAIN.encode(), quote(PLAIN).encode(), inner):
            found = find_secrets(base64.b64encode(gzip.compress(b"some words, " * 30 + b"x" * shift + b"\n" + text + b"\nwords, " * 30)).decode())
            assert [f["kind"] for f in found["found"]] == ["assign"] and found["unread_layers"] == 0


@pytest.mark.parametrize("width", [76, 10**6])
@pytest.mark.parametrize("data, kinds", [
    (gzip.compress(_archive(PLAIN.encode())), ["assign"]), (b"\0" * 9000, []), (b"plain words, " * 500 + PLAIN.encode(), ["assign"])])
def test_large_tokens_inside_a_layer_are_read_in_steps(monkeypatch, width, data, kinds):
    monkeypatch.setattr(secret_scan, "MAX_LAYER_BYTES", 1000)
    monkeypatch.setattr(secret_scan, "STEP", 300)
    token = base64.b64encode(data).decode()
    token = "\n".join(token[at:at + width] for at in range(0, len(token), width))
    for behind, more in (("", []), ("\nAKIA" + "Z" * 16, ["access"])):
        found = find_secrets(base64.b64encode(gzip.compress(f"a header, then\n{token}{behind}\nend, of it".encode())).decode())
        assert [f["kind"] for f in found["found"]] == sorted(kinds + more, key=secret_scan.KINDS.index) and found["unread_layers"] == 0


def test_oversized_layers_are_reported(monkeypatch):
    monkeypatch.setattr(secret_scan, "MAX_LAYER_BYTES", 1000)
    assert find_secrets(base64.b64encode(zlib.compress(b"long " * 1000)).decode())["unread_layers"] == 1


def test_classifiers_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    toxicity, quality = train_toxicity(docs, labels), train_quality(docs, labels)
    scored = score_quality(score_toxicity(docs, toxicity).drop("toxic"), quality).join(labels, "doc_id").where(held_out(labels.doc_id)).toPandas()

    def auc(score, label):
        rank = score.rank()
        good = label == 1
        return (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())

    assert auc(scored.toxicity, scored.toxic) > 0.95 and auc(scored.quality_score, scored.quality) > 0.98
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "word " * 30000, "xx")], "doc_id long, text string, lang string")
    for row in score_quality(score_toxicity(odd, toxicity), quality).collect():
        assert 0 <= row.toxicity <= 1 and 0 <= row.quality_score <= 1


def test_classifiers_without_labels_still_score(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    scored = score_quality(score_toxicity(docs, train_toxicity(docs, labels)), train_quality(docs, labels)).collect()
    assert len(scored) == 2 and all(0 <= r.toxicity <= 1 and 0 <= r.quality_score <= 1 for r in scored)


def test_archives_give_back_every_page(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 500)
    # Page texts that look like archive records are made up to mislead the reader.
    long = "é<p>" * 5000 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [(1, "http://a/ü x", long, "p"), (2, None, long, None), (3, "u", None, None), (4, "u", "", None), (5, "u\r\nX: y", "0\r\n\r\n", None), (None, "u", "solo", None), (6, "u", "same", None), (6, "u", "same", None)]
    path = os.path.join(tmp_dir, "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string"), path)
    got = warc.read_archives(spark, path).collect()
    assert all(r.complete for r in got)
    want = [(i, None if i in (1, 3) else (html or "").encode(), "revisit" if i in (1, 3) else "response") for i, _, html, _ in rows]
    assert sorted(((r.page_id, None if r.payload is None else bytes(r.payload), r.record_type) for r in got), key=str) == sorted(want, key=str)


def test_broken_framing_and_missing_segments(spark, tmp_dir):
    assert warc.from_chunks(b"5\r\nab") is None and warc.from_chunks(b"x\r\n") is None and warc.from_chunks(warc.to_chunks(b"")) == b""
    records = list(warc.page_records(1, "u", os.urandom(200_000), False))
    os.mkdir(os.path.join(tmp_dir, "part"))
    with gzip.open(os.path.join(tmp_dir, "part", "a.gz"), "wb") as out:
        out.write(b"\r\n\r\n".join([records[0], *records[2:], b""]))
    assert [(r.complete, r.payload) for r in warc.read_archives(spark, os.path.join(tmp_dir, "part")).collect()] == [(False, None)]
    assert len(list(warc.parse_records(io.BytesIO(b"\r\n\r\n".join([*records, b""]))))) == len(records)


@pytest.mark.parametrize("head, tail", [("%" + "25" * 100_000 + "70", ""), ("\\" + "u005c" * 20_000 + "u0070", ""), ("%%37%30", ""), ("%7" + "%3" * 50_000 + "0", "")])
def test_escapes_may_be_nested_to_any_depth(head, tail):
    text = f"see {head}assword=made-up-1{tail} here"  # made up for the test
    assert [(f["start"], f["end"]) for f in find_secrets(text)["found"] if f["kind"] == "assign"] == [(4, len(text) - 5)]


def test_damaged_archives_keep_their_good_records(spark, tmp_dir):
    """The damage is made up: bad lengths and framing, and an archive that ends early."""
    page = lambda number: next(warc.page_records(number, "u", b"text %d" % number, False))
    bad_length, bad_frame = page(2).replace(b"Content-Length: ", b"Content-Length: x"), page(3).replace(b"6\r\ntext", b"-6\r\ntext")
    bad_frame = bad_frame.replace(b"Content-Length: %d" % (len(page(3).split(b"\r\n\r\n", 1)[1])), b"Content-Length: %d" % (len(page(3).split(b"\r\n\r\n", 1)[1]) + 1))
    whole = gzip.compress(b"\r\n\r\n".join([page(1), bad_length, bad_frame, page(-4), b""]))
    cut = gzip.compress(b"\r\n\r\n".join([page(5), page(6) + os.urandom(50_000)]))[:-20_000]
    for name, data in (("a.gz", whole), ("b.gz", cut), ("c.gz", b"no archive")):
        with open(os.path.join(tmp_dir, name), "wb") as file:
            file.write(data)
    got = {r.page_id: (r.complete, r.payload) for r in warc.read_archives(spark, tmp_dir).collect()}
    assert {key: value for key, value in got.items() if key != 6} == {1: (True, b"text 1"), 2: (False, None), 3: (False, None), -4: (True, b"text -4"), 5: (True, b"text 5")}
