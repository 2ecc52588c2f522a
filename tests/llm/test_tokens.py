"""Token streams, tokenizer alignment and source comparison against the public libraries and plain Python versions."""

import json
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopkeep.llm import source_divergence, token_alignment, token_stream
from shopkeep.llm.token_stream import Vocabulary, byte_letters, decode, decoded, encode, encode_texts, tokenizer_path

PIECES = [" ", "  ", "\n", "\t", "a", "the", " the", "'s", "'re", "'", "'r", "<|endoftext|>", "<|endof", "é", "日本", "١", "²", "\x1c", "\x85",
          "　", "​", "1", "123", "!!", "=", "-", "\U0001f600", "̀", "▁", "x" * 50, " " * 70, "==" * 40, "ab" * 30, "\r\n", "\x00"]
TEXTS = [None, "", " ", "  ", "end ", "a▁b", "<|endoftext|>", "the cat sat on the mat", "the cat sat on the mat", "\n\n x\t", "日本語のテキスト naïve", "0" * 9000, "\x00"]
ROWS = [(number, text, "own") for number, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def vocabulary():
    with open(tokenizer_path(), "rb") as file:
        return Vocabulary(file.read())


@pytest.mark.parametrize("block, window", [(1 << 16, 1 << 12), (7, 8), (64, 900)])
def test_blocks_of_any_size_give_the_tokens_of_the_whole_text(vocabulary, monkeypatch, block, window):
    monkeypatch.setattr(token_stream, "BLOCK", block)
    monkeypatch.setattr(token_stream, "WINDOW", window)
    known, draw = Tokenizer.from_file(tokenizer_path()), random.Random(block)
    for _ in range(600):
        text = "".join(draw.choice(PIECES) * draw.choice([1, 1, 1, 30]) for _ in range(draw.randrange(12)))
        expected = known.encode(text, add_special_tokens=False).ids
        vocabulary.clear()
        found = encode(vocabulary, text)
        assert found.tolist() == expected
        assert decode(vocabulary, found) == known.decode(expected, skip_special_tokens=False)


def test_no_token_changes_once_the_lookahead_has_been_read():
    letters, draw = {byte: letter for letter, byte in byte_letters().items()}, random.Random(5)
    for _ in range(60):
        spelled, merges = ["a", "b", "c"], []
        while len(merges) < 14:
            pair = (draw.choice(spelled), draw.choice(spelled))
            if "".join(pair) not in spelled:
                merges.append(pair)
                spelled.append("".join(pair))
        singles = [letters[byte] for byte in range(256)]
        tokens = {name: number for number, name in enumerate(dict.fromkeys([*singles, *spelled]))}
        made = Vocabulary(json.dumps({"model": {"vocab": tokens, "merges": merges}, "added_tokens": []}).encode())
        for _ in range(40):
            text = "".join(draw.choice("abc") for _ in range(60)).encode()
            cut, whole = draw.randrange(1, 60), made.merge(text)
            done = 0
            for early, late in zip(made.merge(text[:cut]), whole):
                done += int(made.lengths[early])
                if done > cut - made.lookahead:
                    break
                assert early == late


def test_texts_in_a_table_are_encoded_and_decoded(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, `Tokens` string")
    coded = encode_texts(docs, tokenizer_path())
    assert coded.columns == ["doc_id", "text", "tokens"]
    known = Tokenizer.from_file(tokenizer_path())
    for row in coded.withColumn("again", decoded(spark, tokenizer_path(), F.col("tokens"))).collect():
        assert row.tokens == known.encode(row.text or "", add_special_tokens=False).ids
        assert row.again == (row.text or "")


def _alignment(texts):
    """Tokens, groups and links of each text, step by step."""
    a_model = Tokenizer.from_file(tokenizer_path())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(token_alignment.PIECES))
    letters = byte_letters()
    spelled = lambda token: bytes([int(token[3:5], 16)]) if re.fullmatch("<0x..>", token) else token.replace("▁", " ").encode()
    out = []
    for text in texts:
        a = a_model.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text or "")
        a_bytes = [bytes(letters[x] for x in a_model.id_to_token(token)) for token in a]
        b_bytes = [spelled(b_model.id_to_piece(token)) for token in b]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            out.append(([], [], []))
            continue
        groups, at, sizes = [([], [])], [0, 0], [0, 0]
        while at != [len(a), len(b)]:
            side = int(sizes[1] < sizes[0] or at[0] == len(a))
            groups[-1][side].append((a, b)[side][at[side]])
            sizes[side] += len((a_bytes, b_bytes)[side][at[side]])
            at[side] += 1
            if sizes[0] == sizes[1] and at != [len(a), len(b)]:
                groups.append(([], []))
        out.append((a, b, groups))
    return out


@pytest.mark.parametrize("shard", [1, 8 << 20])
def test_alignment_matches_a_plain_version(spark, monkeypatch, shard):
    monkeypatch.setattr(token_alignment, "SHARD_BYTES", shard)
    docs = spark.createDataFrame([*ROWS, *ROWS[-8:]], "doc_id long, text string, `groups` string").repartition(3)
    got = token_alignment.align_tokens(docs, tokenizer_path(), tokenizer_path(token_alignment.PIECES), parts=3)
    assert got.columns == ["doc_id", *token_alignment.ADDED]
    expected = _alignment([row[1] for row in [*ROWS, *ROWS[-8:]]])
    links = Counter((a[-1], b[-1]) for *_, groups in expected for a, b in groups)
    highest = defaultdict(int)
    for (_, b), count in links.items():
        highest[b] = max(highest[b], count)
    listed = lambda tokens: ",".join(map(str, tokens))
    plain = [(row[0], len(a), len(b), len(groups), len(groups), ";".join(f"{listed(x)}|{listed(y)}" for x, y in groups),
              sum(links[x[-1], y[-1]] == highest[y[-1]] for x, y in groups), sum(links[x[-1], y[-1]] for x, y in groups))
             for row, (a, b, groups) in zip([*ROWS, *ROWS[-8:]], expected)]
    assert sorted(map(tuple, got.collect())) == sorted(plain)
    assert got.where("doc_id = 5").first().n_a == 0  # a mark that stands for a blank is not spelled exactly


def test_alignment_of_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, tokenizer_path(), tokenizer_path(token_alignment.PIECES)).collect() == []


def _divergence(rows, min_docs, top):
    word = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    uses, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in word.findall(text or "")]
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        groups = {source: count for (own, source), count in uses.items() if own == lang}
        share = lambda count: {w: 1 + 10**9 * (count[w] + 2) // (sum(count[x] for x in kept) + 2 * len(kept)) for w in kept}
        shares, usual = {source: share(count) for source, count in groups.items()}, share(sum(groups.values(), Counter()))
        far = lambda p, q: (p - q)**2 // (p + q)
        for source, own in shares.items():
            pairs = sorted((-sum(far(own[w], q[w]) for w in kept), other.encode()) for other, q in shares.items() if other != source)
            terms = sorted((-far(own[w], usual[w]), w.encode()) for w in kept if groups[source][w] and own[w] > usual[w])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [1, 16 << 20])
def test_source_comparison_matches_a_plain_version(spark, monkeypatch, shard):
    monkeypatch.setattr(source_divergence, "SHARD_BYTES", shard)
    draw = random.Random(3)
    words = ["the", "The", "thereafter", "thereabouts", "therea", "naïve", "NAÏVE", "Ünit", "日本語のテキスト", "a", "b", "x" * 20, "x" * 21, "x" * 24, "-", "9"]
    rows = [(" ".join(draw.choice(words) for _ in range(draw.randrange(30))), draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "s10", "é", None]))
            for _ in range(90)]
    rows += [(None, "xx", "s1"), ("", "xx", "s2"), ("the", "xx", None), ("solo", "yy", "s1"), *rows[:5]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    got = source_divergence.compare_sources(docs, min_docs=3, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _divergence(rows, 3, 4)
    assert source_divergence.compare_sources(docs.limit(0)).collect() == []


def test_shares_of_huge_counts_are_exact():
    import numpy as np
    counts = np.array([0, 7, 10**13 + 1, 10**15 - 3])
    assert source_divergence.share(counts, np.array(10**15), 5).tolist() == [1 + 10**9 * (int(c) + 2) // (10**15 + 10) for c in counts]
