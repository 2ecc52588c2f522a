"""Near-duplicate pairs of texts by MinHash with banding.

Texts become sets of word 3-shingles.  Spark ML's ``MinHashLSH`` gives each
set ``bands x rows`` min-hashes; each band of ``rows`` consecutive hashes is
hashed into one bucket key, and two texts are candidates when they share a
bucket in any band.  A pair with Jaccard similarity s becomes a candidate
with probability 1 - (1 - s^rows)^bands (about 1 for s >= 0.9 with the
defaults, and under 5% for s <= 0.3), which keeps the candidate join far
smaller than with single hashes.  Every candidate's exact Jaccard similarity
is then computed from the shingle arrays, so no pair below the threshold is
ever returned.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.session import cut_lineage

BANDS = 20
ROWS = 5


def word_shingles(text: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive lower-cased words."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    n = F.size(words)
    starts = F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))
    shingles = F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " "))
    return F.when(n >= size, F.array_distinct(shingles)).otherwise(F.array().cast("array<string>"))


def similar_pairs(docs: DataFrame, id_col: str, shingles_col: str, threshold: float,
                  bands: int = BANDS, rows: int = ROWS, seed: int = 5) -> DataFrame:
    """``id_a < id_b`` with exact Jaccard similarity at least ``threshold``.

    Equal texts are compared with others as one; their ids are paired once, at the end.
    """
    ids = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(shingles_col).alias("sh"))
                      .where(F.size("sh") > 0).withColumn("text", F.sha2(F.to_json("sh"), 256)))
    owners = ids.select("id", "text").distinct()
    near = _similar_texts(cut_lineage(ids.groupBy(F.col("text").alias("id")).agg(F.first("sh").alias("sh"))),
                          threshold, bands, rows, seed)
    one, other = (owners.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}")) for name in ("x", "y"))
    across = near.join(one, F.col("id_a") == F.col("text_x")).join(other, F.col("id_b") == F.col("text_y"))
    equal = one.join(other, (F.col("text_x") == F.col("text_y")) & (F.col("x") < F.col("y"))).withColumn("similarity", F.lit(1.0))
    return across.where("x != y").select("x", "y", "similarity").union(equal.select("x", "y", "similarity")).select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")


def _similar_texts(base: DataFrame, threshold: float, bands: int, rows: int, seed: int) -> DataFrame:
    """The pairs of ``similar_pairs`` for texts ``id, sh`` that all differ."""
    tf = HashingTF(inputCol="sh", outputCol="v", numFeatures=1 << 24, binary=True).transform(base)
    lsh = MinHashLSH(inputCol="v", outputCol="h", numHashTables=bands * rows, seed=seed).fit(tf)
    hashed = lsh.transform(tf).select(
        "id", F.transform("h", lambda x: vector_to_array(x)[0]).alias("mh"))
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda b: F.xxhash64(F.slice("mh", b * rows + 1, rows)))
    keyed = hashed.select("id", F.posexplode(band_keys).alias("band", "bucket"))
    a, b = keyed.alias("a"), keyed.alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.id") < F.col("b.id")))
            .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct())
    sa = base.select(F.col("id").alias("id_a"), F.col("sh").alias("sa"))
    sb = base.select(F.col("id").alias("id_b"), F.col("sh").alias("sb"))
    scored = cand.join(sa, "id_a").join(sb, "id_b").select(
        "id_a", "id_b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)
