"""Align two tokenizers on the same texts, and count which tokens correspond.

Both token sequences of a text spell the same bytes.  Where tokens of both end
together, the text is cut into groups, and the two tokens that end there are
linked.  How often a pair of tokens is linked in the whole corpus tells how good
each link is.

The links are counted outside memory.  Tasks write them as compressed runs of
(pair, document, count) records, parted by the second token's number and sorted
by it first.  Each run comes with its sums by pair; merging those with a heap
counts every pair, and shows with each second token which of its pairs is the
most frequent.  The runs are then read once more, in the same order, and what
their records contribute goes back to the documents.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import struct
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.llm.texts import documents, keep_columns
from shopkeep.llm.token_stream import TOKENIZER, Vocabulary, encode, shared_model, tokenizer_path
from shopkeep.session import cut_lineage

PIECES = "piece_bpe_32k.model"
#: Parts that the links are dealt over by the second token's number.
PARTS = 16
#: Bytes of text whose links a task sorts together.
SHARD_BYTES = 8 << 20
#: Input partitions whose sums are merged at a time.
MERGED = 32

#: Bits of a token's number, and of a document's within a shard, in a sorted link.
TOKEN_BITS, DOC_BITS = 19, 24
ADDED = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


class Words(Vocabulary):
    """A byte-level vocabulary whose short words are merged by a library, which takes ranks for numbers."""

    def __init__(self, data: bytes):
        super().__init__(data)
        made = [number for _, number in sorted(self.pairs.values())]
        if made != sorted(made) or made[:1] <= [max(self.single)]:
            raise ValueError("the tokens are not numbered in the order of their merges")
        ranks = {self.bytes[number]: number for number in [*self.single, *made]}
        self.library = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def short_word(self, word: str) -> list[int]:
        return self.library.encode_ordinary(word)


class Pieces:
    """A piece model and what its tokens spell."""

    def __init__(self, data: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        pieces = [self.model.id_to_piece(number) for number in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()
                      for number, piece in enumerate(pieces)]
        self.lengths = np.array([len(content) for content in self.bytes])


def aligned(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of two sequences end together with one of the other."""
    at_a, at_b = np.zeros((2, int(a_ends[-1]) + 1), bool)
    at_a[a_ends], at_b[b_ends] = True, True
    return at_b[a_ends], at_a[b_ends]


@functools.cache
def _written(size: int) -> list[str]:
    """Each number below ``size`` with a mark behind it, for one mark after the other."""
    return [f"{number}{mark}" for mark in ",|;" for number in range(size)]


def written_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
    """Groups as text: ``a1,a2|b1;a3|b2,b3``."""
    group, bits = (lambda cuts: np.cumsum(cuts) - cuts), int(max(a.max(), b.max())).bit_length()
    order = np.argsort(np.concatenate([2 * group(a_cuts), 2 * group(b_cuts) + 1]), kind="stable")
    marked = np.concatenate([a + (a_cuts.astype(int) << bits), b + (b_cuts.astype(int) << bits + 1)])[order]
    return "".join(map(_written(1 << bits).__getitem__, marked.tolist()))[:-1]


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length as one compressed block; sorted ones by their steps."""
    return zstandard.compress(struct.pack("<q", len(arrays[0])) + b"".join(np.diff(x, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for x in arrays), 1)


def _read(block: bytes) -> np.ndarray:
    """The arrays of a block, one in each row."""
    data = zstandard.decompress(block)
    size, = struct.unpack_from("<q", data)
    planes = np.frombuffer(data, np.uint8, offset=8).reshape(-1, 8, size)
    return np.cumsum(np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[..., 0], axis=1)


def _runs(links: np.ndarray, first_row: int, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Part, run and sums by pair of a shard's links, given as (second token, first token, document) in one number."""
    links.sort()
    starts = np.flatnonzero(np.diff(links, prepend=-1))
    records, counts = links[starts], np.diff(starts, append=len(links))
    part = (records >> (TOKEN_BITS + DOC_BITS)) % parts
    for number in np.unique(part).tolist():
        chosen = part == number
        own, times = records[chosen], counts[chosen]
        pairs = own >> DOC_BITS
        heads = np.flatnonzero(np.diff(pairs, prepend=-1))
        yield number, _packed(pairs, (own & (1 << DOC_BITS) - 1) + first_row, times), _packed(pairs[heads], np.add.reduceat(times, heads))


#: What each text gives, and what each run of links does.
TEXT_FIELDS = pa.schema([*((name, pa.int64()) for name in ADDED[:4]), ("groups", pa.string()), ("__row", pa.int64())])
RUN_FIELDS = pa.schema([("__part", pa.int32()), ("__run", pa.binary()), ("__sums", pa.binary())])


def _shard(rows: pa.Table, text: str, first_row: int, a_words: Words, b_words: Pieces, parts: int, digest: Callable[[str], str]) -> pa.Table:
    """A row for each text, then the runs of all their links."""
    found, links = [], [np.zeros(0, np.int64)]
    for number, value in enumerate(rows.column(text).to_pylist()):
        row, b = first_row + number, b_words.model.encode(value or "")
        value = f" {value or ''}"  # as the piece model reads it
        if len(value) == 1 or b"".join(map(b_words.bytes.__getitem__, b)) != value.encode():
            found.append((0, 0, 0, 0, "", row))
            continue
        a, b = encode(a_words, value, special=False), np.array(b)  # the first spells every text
        a_cuts, b_cuts = aligned(np.cumsum(a_words.lengths[a]) - 1, np.cumsum(b_words.lengths[b]) - 1)
        pairs = b[b_cuts] << TOKEN_BITS | a[a_cuts]
        links.append(pairs << DOC_BITS | number)
        found.append((len(a), len(b), len(pairs), len(pairs), digest(written_groups(a, b, a_cuts, b_cuts)), row))
    runs = [*_runs(np.concatenate(links), first_row, parts)]
    for field, values in zip(TEXT_FIELDS, zip(*found)):
        rows = rows.append_column(field, pa.array(values, field.type))
    tail = pa.table([[run[i] for run in runs] for i in range(3)], schema=RUN_FIELDS)
    return pa.concat_tables([rows.drop_columns([text]), tail], promote_options="default")


def _coded(load_a, load_b, text: str, parts: int, digest: Callable[[str], str]):
    """Read texts in shards of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, row = [], 0, TaskContext.get().partitionId() << 40
        pieces = (batch.slice(at, 64) for batch in batches for at in range(0, len(batch), 64))
        for piece in chain(pieces, [None]):
            if held and (piece is None or size >= SHARD_BYTES):
                yield from _shard(pa.Table.from_batches(held), text, row, load_a(), load_b(), parts, digest).combine_chunks().to_batches()
                row += sum(map(len, held))
                held, size = [], 0
            if piece is not None:
                held.append(piece)
                size += piece.column(text).nbytes

    return run


def _sums(block: bytes) -> Iterator[tuple[int, int]]:
    return zip(*_read(block).tolist())


def merge_sums(blocks: list[bytes]) -> bytes:
    """Merge sorted sums by pair with a heap into one sorted block."""
    merged = ((pair, sum(map(itemgetter(1), same))) for pair, same in groupby(heapq.merge(*map(_sums, blocks)), itemgetter(0)))
    return _packed(*np.array([*merged], np.int64).reshape(-1, 2).T)


def _merged(runs: DataFrame, *keys: str) -> DataFrame:
    """One block of sums for each group of runs."""
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"__part": group["__part"].iloc[:1], "__sums": [merge_sums(group["__sums"].tolist())]})

    return runs.select("__part", "__sums", *(k for k in keys if k != "__part")).groupBy(*keys).applyInPandas(merge, "__part int, __sums binary")


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the records of each run add to their documents, given the sums of the run's part."""
    for batch in batches:
        for run, sums in zip(batch.column("__run"), batch.column("__sums")):
            pairs, rows, times = _read(run.as_py())
            known, counts = _read(sums.as_py())
            second = known >> TOKEN_BITS
            heads = np.flatnonzero(np.diff(second, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(counts, heads), np.diff(heads, append=len(known)))
            at = np.searchsorted(known, pairs)
            order = np.argsort(rows, kind="stable")
            heads = np.flatnonzero(np.diff(rows[order], prepend=-1))
            total = lambda values: np.add.reduceat((values * times)[order], heads)
            yield pa.RecordBatch.from_pydict({"__row": rows[order][heads], "n_best": total((counts == highest)[at]), "count_sum": total(counts[at])})


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text: str = "text", digest: Callable[[str], str] = str,
                 parts: int = PARTS) -> DataFrame:
    """Align a byte-level tokenizer (``a_path``) with a piece model (``b_path``) on each text behind a blank.

    Returns the columns of ``docs`` without the text, and: the tokens of both
    (``n_a``, ``n_b``), the groups and their number, the links, how many links
    are their second token's most frequent (``n_best``, ties included) and the
    sum of all links' counts in the corpus.  ``groups`` is ``digest`` of the
    groups as text, for those who need no more than that to be stored.

    A text that is null, empty or not spelled exactly by the piece model has no
    tokens: zeros and an empty string.  Repeated rows count as often as they
    occur.  Input columns with the names of added ones are replaced.
    """
    spark = docs.sparkSession
    names = [name for name in keep_columns(docs, ADDED) if name != text]
    fields = [T.StructField(name, docs.schema[name].dataType) for name in names]
    fields += [T.StructField(name, T.StringType() if name == "groups" else T.LongType()) for name in ADDED[:5]]
    fields += [T.StructField("__row", T.LongType()), T.StructField("__part", T.IntegerType()),
               T.StructField("__run", T.BinaryType()), T.StructField("__sums", T.BinaryType())]
    code = _coded(shared_model(spark, a_path, Words), shared_model(spark, b_path, Pieces), text, parts, digest)
    coded = cut_lineage(docs.select(*(F.col(f"`{name}`") for name in names), F.col(text)).mapInArrow(code, T.StructType(fields)))
    runs = coded.where("__part is not null").select("__part", "__run", "__sums")
    some = _merged(runs.withColumn("__some", F.crc32("__sums") % F.lit(1 + coded.rdd.getNumPartitions() // MERGED)), "__part", "__some")
    # Linked tokens end alike, so a token has at most as many partners as bytes: the sums are bounded by the vocabularies.
    sums = F.broadcast(_merged(some, "__part"))
    added = runs.drop("__sums").join(sums, "__part").select("__run", "__sums").mapInArrow(_contributions, "__row long, n_best long, count_sum long")
    added = added.groupBy("__row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    rows = coded.where("__part is null").drop("__part", "__run", "__sums")
    return rows.join(added, "__row", "left").fillna(0, ["n_best", "count_sum"]).drop("__row")


def alignment_report(spark: SparkSession, data_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Per document: tokens by both tokenizers, groups and links, with a digest of the groups."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = align_tokens(docs, a_path or tokenizer_path(TOKENIZER), b_path or tokenizer_path(PIECES), digest=lambda groups: hashlib.sha256(groups.encode()).hexdigest())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
