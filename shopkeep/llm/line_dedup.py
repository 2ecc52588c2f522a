"""Drop lines that many documents share.

Lines are compared by a normalised key.  A key that enough documents hold is
boilerplate: it stays in one document, the one with the largest id, and goes
from all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.texts import WHITESPACE, documents, keep_columns, lower_ascii
from shopkeep.session import cut_lineage

MIN_CHARS = 20
MIN_DOCS = 3


def _with_lines(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with their lines and, in the same order, the lines' keys."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    bare = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITESPACE)))
    return docs.withColumns({"__lines": lines, "__keys": F.transform(bare, lower_ascii)})


def _hashed(rows: DataFrame, min_chars: int) -> DataFrame:
    """Two hashes, 96 bits together, in place of each key that is long enough."""
    return (rows.where(F.char_length("__key") >= min_chars)
            .withColumns({"__a": F.xxhash64("__key"), "__b": F.hash("__key")}).drop("__key"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    A text splits at line feeds; a line's key is the line without ASCII
    whitespace at its ends and with A-Z lower-cased.  Keys of at least
    ``min_chars`` characters found in ``min_docs`` documents lose their lines
    everywhere but in the largest ``doc_id`` that holds them, where all
    repeats stay.  The remaining lines are joined again in their order.

    The result has the columns of ``docs`` with the shortened ``text``, plus
    ``n_lines`` (before dropping) and ``n_dropped``; input columns of these
    two names are replaced.  A null or empty text is one empty line and
    becomes the empty text.  Rows that repeat a ``doc_id`` count as separate
    documents and keep a line together if they hold its largest id; a null id
    is smaller than any other.

    Only keys' hashes are shuffled to find shared lines, and they are counted
    before the shuffle, so a line in every document costs one row per task.
    """
    shared = (_hashed(_with_lines(docs, text)
                      .select(F.col(doc_id).alias("__id"), F.explode(F.array_distinct("__keys")).alias("__key")), min_chars)
              .groupBy("__a", "__b").agg(F.count("*").alias("__n"), F.max("__id").alias("__keeper"))
              .where(F.col("__n") >= min_docs).drop("__n"))
    shared = cut_lineage(shared)
    # A row is found again by its id and text; rows equal in both drop the same lines.
    row = {"__id": F.col(doc_id), "__text": F.xxhash64(F.col(text))}
    dropped = (_hashed(_with_lines(docs, text).withColumns(row)
                       .select("__id", "__text", F.posexplode("__keys").alias("__at", "__key")), min_chars)
               .join(shared, ["__a", "__b"])
               .where(~F.col("__id").eqNullSafe(F.col("__keeper")))
               .groupBy("__id", "__text").agg(F.collect_set("__at").alias("__gone")))
    dropped = dropped.select(F.col("__id").alias("__of"), F.col("__text").alias("__hash"), "__gone")
    lined = _with_lines(docs, text).withColumns(row).drop("__keys")
    joined = lined.join(dropped, F.col("__id").eqNullSafe(F.col("__of")) & (F.col("__text") == F.col("__hash")), "left")
    positions = F.sequence(F.lit(0), F.size("__lines") - 1)
    kept = F.when(F.col("__gone").isNull(), F.col("__lines")).otherwise(
        F.transform(F.array_except(positions, "__gone"), lambda at: F.get("__lines", at)))
    added = {"n_lines": F.size("__lines").cast("long"),
             "n_dropped": F.coalesce(F.size("__gone"), F.lit(0)).cast("long")}
    return joined.select(*[F.array_join(kept, "\n").alias(c) if c == text else F.col(f"`{c}`")
                           for c in keep_columns(docs, list(added))],
                         *[value.alias(name) for name, value in added.items()])


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, digest of what stays."""
    return (drop_shared_lines(documents(spark, data_dir))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
