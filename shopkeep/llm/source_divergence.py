"""Audit how far the sources of each language differ in the words they use.

Words are counted by sorting pointers.  Each task keeps its texts as one Arrow
buffer, points at the start of every word, and sorts the pointers by the words
behind them, eight bytes at a time: where a slice is equal, the next one
decides.  Runs of equal words then give the number of documents and the uses by
source, and only those leave the task.

Word shares are whole numbers (billionths, slightly evened out so that no word
has a share of zero), so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.llm.texts import documents
from shopkeep.session import cut_lineage, ship_library

#: Documents of a language that a word must occur in to be compared.
MIN_DOCS = 10
#: Words reported for each source.
TOP_WORDS = 10
#: Bytes of text whose words a task sorts together.
SHARD_BYTES = 16 << 20

#: What is known of a word for each source.
COUNTED = ["source", "uses", "docs"]
#: Bytes that words consist of: ASCII letters and all that is not ASCII.
_IS_WORD = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])
_LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)
#: Keeps the first 0 to 8 bytes of a slice.
_FIRST = np.array([0, *(~((1 << 64 - 8 * size) - 1) & (1 << 64) - 1 for size in range(1, 9))], np.uint64)


def sorted_words(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words at ``starts`` of ``text``, equal ones by position, and where runs of equal words begin.

    ``text`` ends with eight spare bytes.
    """
    slices = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    order, is_first = np.arange(len(starts)), np.zeros(len(starts), bool)
    is_first[:1] = True
    open_places, depth = order.copy(), 0  # places whose run may still hold different words
    while len(open_places):
        chosen = order[open_places]
        left = np.clip(sizes[chosen] - depth, 0, 8)
        keys = slices[np.minimum(starts[chosen] + depth, len(slices) - 1)].astype(np.uint64) & _FIRST[left]
        run = np.cumsum(is_first[open_places])
        by = np.lexsort((left, keys, run)) if depth else np.lexsort((left, keys))
        order[open_places], keys, left = chosen[by], keys[by], left[by]
        is_first[open_places[1:]] |= (keys[1:] != keys[:-1]) | (left[1:] != left[:-1])
        # A run goes on if it has several words that do not end in this slice.
        alone = is_first[open_places] & np.append(is_first[open_places[1:]], True)
        open_places, depth = open_places[~alone & (left == 8)], depth + 8
    return order, np.flatnonzero(is_first)


def count_words(texts: pa.Array, groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Words, their group, their uses and the documents they occur in, for texts that belong to numbered groups."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    text, ends = np.concatenate([_LOWER[raw], np.zeros(8, np.uint8)]), ends - ends[0]
    inside = np.append(_IS_WORD[text[:-8]], False)
    begins, stops = inside.copy(), ~inside
    begins[1:] &= ~inside[:-1]
    begins[ends] |= inside[ends]  # a word ends with its text
    starts = np.flatnonzero(begins)
    stops[ends] = True
    stop_places = np.flatnonzero(stops)
    sizes = stop_places[np.searchsorted(stop_places, starts, "right")] - starts
    document = np.searchsorted(ends, starts, "right") - 1
    by_group = np.argsort(groups[document], kind="stable")
    starts, sizes, document = starts[by_group], sizes[by_group], document[by_group]
    order, heads = sorted_words(text, starts, sizes)
    document, group, word = document[order], groups[document[order]], np.zeros(len(order), np.int64)
    word[heads] = 1
    is_new = (word == 1) | (np.diff(group, prepend=-1) != 0)
    runs = np.flatnonzero(is_new)
    if not len(runs):
        return [], runs, runs, runs
    uses = np.diff(runs, append=len(order))
    docs = np.add.reduceat((is_new | (np.diff(document, prepend=-1) != 0)).astype(np.int64), runs)
    data, first = text.tobytes(), order[runs]
    words = [data[at:at + size] for at, size in zip(starts[first].tolist(), sizes[first].tolist())]
    return words, group[runs], uses, docs


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each word by language and source, for shards of bounded size."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 64):
            held.append(batch.slice(at, 64))
            size += held[-1].column("text").nbytes
            if size >= SHARD_BYTES:
                yield _shard_counts(held)
                held, size = [], 0
    if held:
        yield _shard_counts(held)


def _shard_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    keys = rows.select(["lang", "source"]).to_pandas()
    groups = keys.groupby(["lang", "source"]).ngroup().to_numpy()
    names = keys.groupby(["lang", "source"]).size().index
    words, group, uses, docs = count_words(rows.column("text").combine_chunks().cast(pa.string()), groups)
    # Each group is there once more without a word, for those that have none.
    none = np.zeros(len(names), np.int64)
    group, uses, docs = (np.append(*parts).astype(np.int64) for parts in ((group, np.arange(len(names))), (uses, none), (docs, none)))
    words = pa.array([*words, *[b""] * len(names)], pa.binary()).cast(pa.string())
    langs, sources = (names.get_level_values(level) for level in range(2))
    lang = names.codes[0][group]
    by_source = pa.StructArray.from_arrays([pa.array(sources[group], pa.string()), pa.array(uses), pa.array(docs)], COUNTED)
    heads = np.flatnonzero(np.append(True, (lang[1:] != lang[:-1]) | pc.not_equal(words[1:], words[:-1]).to_numpy(False)))
    return pa.RecordBatch.from_pydict({
        "lang": pa.array(langs[group[heads]], pa.string()), "word": words.take(pa.array(heads)),
        "uses": pa.ListArray.from_arrays(np.append(heads, len(group)).astype(np.int32), by_source)})


def word_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, word, uses, docs`` over all texts; the empty word stands for the group itself.

    Words are runs of ASCII letters and of characters beyond ASCII, with A-Z in
    lower case.  Null texts, languages and sources are read as empty ones.
    """
    ship_library(docs.sparkSession)
    plain = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to)
                          for name, to in ((text, "text"), (lang, "lang"), (source, "source"))))
    counted = plain.mapInArrow(_counted, "lang string, word string, uses array<struct<source: string, uses: long, docs: long>>")
    # One exchange serves this count and any further one by word.
    counted = counted.repartition("lang", "word").select("lang", "word", F.inline("uses"))
    return counted.groupBy("lang", "word", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def share(uses: np.ndarray, total: np.ndarray, n_words: int) -> np.ndarray:
    """Billionths of all uses that a word has, if each word had two uses more; at least one.

    Divides three digits at a time, so that counts of up to 10^15 do not overflow.
    """
    whole = np.maximum(total + 2 * n_words, 1)
    result, rest = np.ones_like(uses), uses + 2
    part = np.zeros_like(uses)
    for _ in range(3):
        rest = rest * 1000
        part, rest = part * 1000 + rest // whole, rest % whole
    return result + part


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares differ, for their size."""
    return (p - q) ** 2 // (p + q)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between each two sources summed over the words of a batch, and of each source's words from the language."""
    for batch in batches:
        table = pa.table(batch)
        for lang in table.column("lang").unique():
            yield from pa.table(_distances(lang.as_py(), table.filter(pc.equal(table.column("lang"), lang)).combine_chunks())).to_batches()


def _distances(lang: str, rows: pa.Table) -> dict[str, pa.Array]:
    sources = rows.column("sources")[0].values
    names, totals = sources.field("source"), sources.field("total").to_numpy()
    n_words, uses = rows.column("n_words")[0].as_py(), rows.column("uses").combine_chunks()
    counts = np.zeros((len(rows), len(names)), np.int64)
    at = np.repeat(np.arange(len(rows)), uses.value_lengths().to_numpy()), pc.index_in(uses.flatten().field("source"), names).to_numpy()
    counts[at] = uses.flatten().field("uses").to_numpy()
    shares, is_word = share(counts, totals, n_words), pc.not_equal(rows.column("word"), "").to_numpy()
    pairs = np.array([distance(shares[:, [i]], shares)[is_word].sum(axis=0) for i in range(len(names))])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    usual = share(counts.sum(axis=1), totals.sum(), n_words)[:, None]
    word, source = np.nonzero((counts > 0) & (shares > usual) & is_word[:, None])
    parts = np.repeat(["pair", "term"], [len(one), len(word)])
    return {"lang": pa.array([lang] * len(parts), pa.string()), "source": names.take(pa.array(np.append(one, source))), "part": pa.array(parts, pa.string()),
            "item": pa.concat_arrays([names.take(pa.array(other)), rows.column("word").combine_chunks().take(pa.array(word))]),
            "value": pa.array(np.append(pairs[one, other], distance(shares, usual)[word, source]))}


def compare_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    min_docs: int = MIN_DOCS, top: int = TOP_WORDS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how the sources of each language differ.

    ``pair`` rows give the distance to every other source of the language, the
    furthest first.  ``term`` rows give the ``top`` words that a source uses more
    than its language does.  Only words in at least ``min_docs`` documents of the
    language count; without any, all distances are 0.  Ties go by name.

    The result has a row for each two sources of a language, and so has what a
    task holds; words are spread over tasks.  Null texts, languages and sources
    are read as empty ones; repeated rows count as often as they occur; an empty
    table gives no rows.
    """
    counts = word_counts(docs, text, lang, source)
    words = cut_lineage(counts.groupBy("lang", "word").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("uses")).where((F.col("docs") >= min_docs) | (F.col("word") == "")))
    totals = words.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    languages = (totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
                 .join(words.groupBy("lang").agg(F.count_if(F.col("word") != "").alias("n_words")), "lang"))
    # The result has the square of this table's entries, so it is small enough for every task.
    compared = words.join(F.broadcast(languages), "lang").select("lang", "word", "uses", "sources", "n_words").mapInArrow(
        _compared, "lang string, source string, part string, item string, value long")
    best_first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("value"), "item")).alias("rank")
    compared = cut_lineage(compared)
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = compared.where("part = 'term'")
    return pairs.select("*", best_first("lang", "source")).unionByName(terms.select("*", best_first("lang", "source")).where(F.col("rank") <= top))


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the delivered documents differ, by language."""
    return compare_sources(documents(spark, data_dir))
