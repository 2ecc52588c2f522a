"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; which rules count is the business of a policy,
applied later without touching the texts again.  Policies are versioned, so
an old decision can be repeated, and an ablation tells from the bits alone
how many documents each rule rejects by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.texts import WHITESPACE, documents, keep_columns, let, words_of

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_word_lines", "n_capitals"]

#: Rules in bit order: a document fails where the condition holds.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_word_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
BASE_RULES = ["too_few_words", "repeated_words"]
POLICIES = {"base-1": BASE_RULES, "prose-1": list(RULES)}
POLICY = "prose-1"


def policy_mask(rules: list[str]) -> int:
    """The bits of ``rules``; an unknown name is an error."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in set(rules))


def _repeat_words(words: Column) -> Column:
    """Words inside a five-word window that the text holds at least twice."""
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            same = lambda pair, at: F.coalesce(F.get(pairs, at)["h"] == pair["h"], F.lit(False))
            found = F.filter(pairs, lambda pair, at: same(pair, at - 1) | same(pair, at + 1))
            return F.array_sort(F.transform(found, lambda pair: pair["i"]))

        first = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(let(ranked, starts), first,
                           lambda state, at: F.struct((state["total"] + F.least(F.lit(WINDOW), at - state["last"])).alias("total"),
                                                      at.alias("last")),
                           lambda state: state["total"])

    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(WINDOW)])))
    return let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0))


def _measures(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    letters = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    of_words = let(words_of(text), lambda words: F.struct(
        F.size(words).alias("n_words"), F.char_length(F.array_join(words, "")).alias("word_chars"),
        _repeat_words(words).alias("n_repeat_words")))
    full = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    of_lines = let(full, lambda lines: F.struct(
        F.size(lines).alias("n_word_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"),
                    letters(SYMBOLS).alias("n_symbols"), letters("[A-Z]+").alias("n_capitals"))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed_rules``, one bit per rule of ``RULES``.

    Words are runs without ASCII whitespace.  A null text has no words and is
    measured like an empty one.  Input columns named like a measurement are
    replaced.  The work is one pass over the rows without a shuffle.
    """
    added = [*MEASURES, "failed_rules"]
    where = {"n_words": "words", "word_chars": "words", "n_repeat_words": "words",
             "n_word_lines": "lines", "n_dup_lines": "lines"}
    measured = docs.select(*[F.col(f"`{c}`") for c in keep_columns(docs, added)], _measures(F.col(text)).alias("__m"))
    measured = measured.select(*[F.col(f"`{c}`") for c in measured.columns if c != "__m"], *[
        F.col(f"__m.{where[m]}.{m}" if m in where else f"__m.{m}").cast("long").alias(m) for m in MEASURES])
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(policy: str = POLICY) -> Column:
    """True where a ledger row fails no rule of the named policy."""
    return F.col("failed_rules").bitwiseAND(policy_mask(POLICIES[policy])) == 0


def ablations(ledger: DataFrame, policy: str = POLICY) -> DataFrame:
    """Per rule of a policy: documents it fails, and those no other rule of it fails.

    The second figure is what dropping the rule would bring back.  Rows are
    counted per failure pattern first, of which there are at most two to the
    number of rules; the rules are then told apart by their bits.
    """
    mask = policy_mask(POLICIES[policy])
    patterns = (ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(policy_mask([rule])).alias("bit")) for rule in POLICIES[policy]])
    return (patterns.select("bits", "n", F.inline(rules))
            .groupBy("rule").agg(
                F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    ledger = rule_ledger(documents(spark, data_dir))
    base = F.col("failed_rules").bitwiseAND(policy_mask(BASE_RULES)) != 0
    return ledger.select("doc_id", *MEASURES[:5], base.alias("base_failed"), passes().alias("kept"), "failed_rules")
