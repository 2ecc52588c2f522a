"""Byte-level BPE as a stream: encode and decode texts of any length in constant memory.

Merging two neighbours can change tokens to their left only as far as a chain
of later merges reaches, and the merge list alone bounds that reach.  So a token
is final as soon as that many bytes behind it have been read.  The encoder
emits it then and forgets it; only words longer than a window ever wait.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.texts import documents, keep_columns
from shopkeep.session import ship_library

TOKENIZER = "byte_bpe_50k.json"
#: Characters that are read, and bytes of one word that are merged, at a time.
BLOCK, WINDOW = 1 << 16, 1 << 12
#: Words whose tokens a worker remembers; up to as many earlier ones are kept as well.
KNOWN_WORDS = 1 << 17

_SPACE, _CLASSES = r"\p{White_Space}", (r"\p{L}", r"\p{N}", r"[^\p{White_Space}\p{L}\p{N}]")
#: The parts of a text that are merged by themselves.
_WORD = regex.compile("|".join([r"'s|'t|'re|'ve|'m|'ll|'d", *(f" ?{c}+" for c in _CLASSES), rf"{_SPACE}+(?!\P{{White_Space}})", f"{_SPACE}+"]))
#: A word that began earlier goes on with characters of its class.
_REST = [regex.compile(f"{c}*") for c in (*_CLASSES, _SPACE)]
#: A blank behind another character always begins a new word.
_BORDER = regex.compile(rf"(?r)(?<=\P{{White_Space}}){_SPACE}")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it is visible, else the next free one."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token after which no further text can change it.

    Text behind a place first matters to the token that ends there, when that
    merges to the right.  Each further change is a later merge of the token
    before, with one that begins where the change before it began.  The longest
    such chain is found in one pass over the list.
    """
    reach, made = {}, set()
    for left, right in merges:
        if any(len(part) > 1 and part not in made for part in (left, right)):
            raise ValueError(f"{left + right!r} is merged before its parts are")
        made.add(left + right)
        before = max(reach.get(right[:size], 0) for size in range(1, len(right) + 1))
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0)


class Vocabulary(dict):
    """Tokens of words by their text, filled as words occur, and what each token spells."""

    def __init__(self, data: bytes):
        super().__init__()
        self.earlier = {}
        file, letters = json.loads(data), byte_letters()
        spell = lambda token: bytes(letters[letter] for letter in token)
        ids = {spell(token): number for token, number in file["model"]["vocab"].items()}
        pairs = [tuple(map(spell, pair.split(" ") if isinstance(pair, str) else pair)) for pair in file["model"]["merges"]]
        self.lookahead = sufficient_lookahead(pairs)
        self.single = [ids[bytes([byte])] for byte in range(256)]
        self.pairs = {(ids[left], ids[right]): (rank, ids[left + right]) for rank, (left, right) in reversed([*enumerate(pairs)])}
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        spelled = ids | {content.encode(): number for content, number in self.special.items()}
        self.bytes = [b""] * (max(spelled.values()) + 1)
        for content, number in spelled.items():
            self.bytes[number] = content
        self.lengths = np.array([len(content) for content in self.bytes])

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbours, the first pair of the list first and from left to right, until no pair is left."""
        tokens, size, pairs = [self.single[byte] for byte in data], len(data), self.pairs
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found[0], at) for at in range(size - 1) if (found := pairs.get((tokens[at], tokens[at + 1])))]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            follower = after[at]
            if tokens[at] is None or follower == size:
                continue
            found = pairs.get((tokens[at], tokens[follower]))
            if found is None or found[0] != rank:
                continue
            tokens[at], tokens[follower] = found[1], None
            after[at] = behind = after[follower]
            if behind < size:
                before[behind] = at
                if found := pairs.get((tokens[at], tokens[behind])):
                    heapq.heappush(heap, (found[0], at))
            if (ahead := before[at]) >= 0 and (found := pairs.get((tokens[ahead], tokens[at]))):
                heapq.heappush(heap, (found[0], ahead))
        return [token for token in tokens if token is not None]

    def stable(self, data: bytearray, is_end: bool) -> Iterator[int]:
        """Take from ``data`` the tokens that no further bytes can change; at the end, all."""
        window = max(WINDOW, 2 * self.lookahead + 2 * int(self.lengths.max()))
        while len(data) > window or is_end and data:
            final = len(data) if is_end and len(data) <= window else window - self.lookahead
            done = 0
            for token in self.merge(bytes(data[:window])):
                if done + self.lengths[token] > final:
                    break
                done += int(self.lengths[token])
                yield token
            del data[:done]

    def short_word(self, word: str) -> list[int]:
        return self.merge(word.encode())

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(word) > 64:
            return tuple(self.stable(bytearray(word.encode()), True))
        if len(self) >= KNOWN_WORDS:  # words in use are taken over from the earlier ones
            self.earlier = dict(self)
            self.clear()
        self[word] = tokens = self.earlier.get(word) or tuple(self.short_word(word))
        return tokens


_MODELS: dict[tuple[type, str], object] = {}


def shared_model(spark: SparkSession, path: str, kind: Callable[[bytes], object] = Vocabulary) -> Callable[[], object]:
    """A function that gives tasks a model made from the file at ``path``, once in each worker."""
    ship_library(spark)
    with open(path, "rb") as file:
        data = file.read()
    return functools.partial(_model, kind, hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data))


def _model(kind: Callable[[bytes], object], digest: str, sent: Broadcast) -> object:
    if (kind, digest) not in _MODELS:
        _MODELS[kind, digest] = kind(sent.value)
    return _MODELS[kind, digest]


class Encoder:
    """Turns a text that arrives in blocks into tokens.

    ``special`` tokens are recognised where their strings stand in the text;
    without it, such strings are text like any other.
    """

    def __init__(self, vocabulary: Vocabulary, special: bool = True):
        self.words, self.special = vocabulary, vocabulary.special if special else {}
        self.held, self.word, self.rest = "", bytearray(), None

    def feed(self, block: str) -> Iterator[Iterable[tuple[int, ...]]]:
        """The tokens that are final once ``block`` has been read, by word."""
        text = self.held + block
        while self.special and (found := self.words.split.search(text)):
            self.held = text[:found.start()]
            yield from self.close()
            yield [(self.special[found[0]],)]
            text = text[found.end():]
        known = len(text) - max((size for name in self.special for size in range(1, len(name)) if text.endswith(name[:size])), default=0)
        yield from self._tokens(text[:known], False)
        self.held += text[known:]

    def close(self) -> Iterator[Iterable[tuple[int, ...]]]:
        """The tokens that are left at the end of the text."""
        text, self.held = self.held, ""
        yield from self._tokens(text, True)

    def _tokens(self, text: str, is_end: bool) -> Iterator[Iterable[tuple[int, ...]]]:
        """Tokens of ``text``; what later text may change is held."""
        at = 0
        if self.rest is not None:
            at = self.rest.match(text).end()
            goes_on = at == len(text) and not is_end
            if self.rest is _REST[-1] and at and not (is_end and at == len(text)):
                at -= 1  # the last blank may belong to the next word
            self.word += text[:at].encode()
            yield [tuple(self.words.stable(self.word, not goes_on))]
            if goes_on:
                self.held = text[at:]
                return
            self.rest = None
        border = None if is_end else _BORDER.search(text, at)
        end = len(text) if is_end else border.start() if border else at
        yield map(self.words.__getitem__, _WORD.findall(text[at:end]))
        self.held = text[end:]
        if len(self.held) > WINDOW:
            yield from self._long(self.held)

    def _long(self, text: str) -> Iterator[Iterable[tuple[int, ...]]]:
        """Tokens of a text without a border, of which the last word may go on."""
        for found in _WORD.finditer(text):
            if found.end() == len(text) or found.start() + 3 > len(text):
                break
            yield [self.words[found[0]]]
        self.held = text[found.start():]
        if len(self.held) > WINDOW:
            last = self.held[-1]
            self.rest = next(rest for rest in _REST if rest.fullmatch(last))
            is_blank = self.rest is _REST[-1]
            self.word, self.held = bytearray(self.held[:-1 if is_blank else None].encode()), last if is_blank else ""
            yield [tuple(self.words.stable(self.word, False))]


def encode(vocabulary: Vocabulary, text: str, special: bool = True) -> np.ndarray:
    """The tokens of a whole text."""
    encoder = Encoder(vocabulary, special)
    blocks = (encoder.feed(text[at:at + BLOCK]) for at in range(0, len(text), BLOCK))
    words = chain.from_iterable(chain(chain.from_iterable(blocks), encoder.close()))
    return np.fromiter(chain.from_iterable(words), np.int32)


def decode(vocabulary: Vocabulary, tokens: np.ndarray) -> str:
    """The text of tokens; bytes that form no character become U+FFFD.

    A character may be spread over tokens and blocks, so the state between
    blocks is its bytes so far.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    blocks = (b"".join(map(vocabulary.bytes.__getitem__, tokens[at:at + BLOCK].tolist())) for at in range(0, len(tokens), BLOCK))
    return "".join([*map(machine.decode, blocks), machine.decode(b"", True)])


def encode_texts(docs: DataFrame, path: str, text: str = "text", special: bool = True) -> DataFrame:
    """``docs`` with ``tokens``, the token ids of each text by the tokenizer file at ``path``.

    A null or empty text has none.  An input column named ``tokens`` is replaced.
    """
    load = shared_model(docs.sparkSession, path)

    def run(texts: pa.Array) -> pa.Array:
        found = [encode(load(), value or "", special) for value in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    # Spark would encode anew for each later use of the tokens if it could count on equal results.
    tokens = F.arrow_udf(run, "array<int>").asNondeterministic()(F.col(text))
    return docs.select(*(F.col(f"`{c}`") for c in keep_columns(docs, ["tokens"])), tokens.alias("tokens"))


def decoded(spark: SparkSession, path: str, tokens: Column) -> Column:
    """The text that each array of token ids stands for; null for null."""
    load = shared_model(spark, path)

    def run(arrays: pa.Array) -> pa.Array:
        return pa.array([None if value is None else decode(load(), value.values.to_numpy()) for value in arrays], pa.string())

    return F.arrow_udf(run, "string")(tokens)


def token_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per document: number of tokens, digest of their ids, and digest of the text they decode to."""
    path = path or tokenizer_path()
    coded = encode_texts(documents(spark, data_dir).select("doc_id", "text"), path).drop("text")
    return coded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, path, F.col("tokens")), 256).alias("decoded_sha256"))
