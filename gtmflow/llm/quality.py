"""Quality rules as a ledger: every rule is evaluated once per document, policies come later.

The ledger stores the measurements and one bit per failed rule. A policy is a named set of
rules; applying one, comparing two or asking what a single rule costs only tests bits, so a
new policy never reads the texts again. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
# Scripts that put no blanks between words: Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{20000}-\x{3FFFF}]"

# Rule: SQL condition over the measurements, true if the document fails. The order fixes the bits.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclaims > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "few_units": "n_units < 50",
    "symbols_per_unit": "10 * n_symbols > n_units",
    "exclamations_per_unit": "10 * n_exclaims > n_units",
    "long_units": "word_chars > 20 * n_units",
}
BASE = ("few_words", "repeated_phrases")

# Policies by version; older ones stay so that earlier selections can be repeated.
POLICIES = {
    "base": BASE,
    "2": (*BASE, "symbols", "exclamations", "capitals", "repeated_lines", "short_words", "long_words"),
    # As 2, but fair to texts without blanks between words.
    "3": ("repeated_phrases", "few_units", "symbols_per_unit", "exclamations_per_unit", "capitals", "repeated_lines", "short_words", "long_units"),
}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ledger(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, the measurements and ``failures``, a bit per failed rule.

    Words are runs without ASCII white space. n_repeat_words counts words inside three-word
    windows that occur at least twice in the text, n_dup_lines the lines with a word that equal
    an earlier line. n_units adds half the characters of scripts without blanks between words to
    the number of words. A null or empty text has no words and fails few_words. Repeated rows and
    null ids are measured like any other row; other columns are not looked at."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("trimmed", F.btrim("text", F.lit(" \t\n\x0b\f\r")))
    rows = rows.select(
        "id",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", SPACE + "+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclaims"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(UNSPACED)).cast("long").alias("n_unspaced"),
    )
    rows = rows.withColumn("windows", F.expr(
        "slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(size(words) - 2, 0))"
    ))
    # Sorted with their places, equal windows are neighbours; most texts have none and skip this.
    rows = rows.withColumn("sorted", F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows) THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END"
    ))
    rows = rows.withColumn("places", F.expr(
        "sort_array(transform(filter(sorted, (x, k) -> x.h = get(sorted, k - 1).h OR x.h = get(sorted, k + 1).h), x -> x.i))"
    ))
    covered = "aggregate(transform(places, (p, k) -> least(3, coalesce(get(places, k + 1) - p, 3))), 0L, (a, x) -> a + x)"
    # Generated rather than projected, so that a later filter on the ledger is not computed from
    # the texts a second time.
    rows = rows.select("id", F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", F.expr("cast(size(lines) - size(array_distinct(lines)) as long)").alias("n_dup_lines"),
        F.expr(f"coalesce({covered}, 0L)").alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"),
        "n_exclaims", "n_capitals", F.expr("size(words) + n_unspaced div 2").alias("n_units"),
    ))))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    return rows.withColumn("failures", sum(bits[1:], bits[0]).cast("long")).withColumnRenamed("id", id_col)


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would be kept without it."""
    rules = POLICIES[policy]
    counted = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(rules))).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    each = counted.withColumn("rule", F.explode(F.array(*map(F.lit, rules))))
    bit = F.element_at(F.create_map(*[x for r in rules for x in (F.lit(r), F.lit(mask((r,))))]), F.col("rule")).cast("long")
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("n"))), F.lit(0)).alias("failed_only_this"),
    )
