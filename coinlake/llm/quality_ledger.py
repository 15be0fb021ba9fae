"""Quality rules, evaluated once and kept as a ledger of failure bits.

Each document gets its measurements and one long whose bits say which rules it
fails. A policy is a set of rules; its verdict, and what dropping or adding a
rule would change, then follow from the bits alone, without reading texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: A rule's place is its bit, so new rules go to the end.
RULES = ("few_words", "repeated_words", "many_words", "short_words", "long_words", "symbols", "repeated_lines")


def _rules() -> dict[str, Column]:
    """Whether a document fails each rule, from its measurements."""
    mean = _share("word_chars", "n_words")
    fails = [
        F.col("n_words") < 50,
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        F.col("n_words") > 100_000,
        mean < 3,
        mean > 12,
        _share("n_symbols", "n_words") > 0.1,
        _share("n_dup_lines", "n_lines") > 0.3,
    ]
    return dict(zip(RULES, fails, strict=True))


#: Versions of the filter: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": RULES,
}


def mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """Counts over every whole text: ``doc_id, n_words, word_chars, n_symbols,
    n_lines, n_dup_lines, n_repeat_words``.

    Words are runs without ASCII white space. ``n_lines`` are lines with a
    word, ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words``
    are the words inside 3-word windows that occur twice or more in the text.
    A null or empty text has zeros; repeated rows are measured each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.col("doc_id"),
        text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.array_remove(F.transform(F.split(text, "\n"), lambda x: F.when(F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0, x).otherwise("")), "").alias("lines"),
    )
    counted = split.select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Enough bits for a place in the text; the rest of a long holds hash bits.
        F.length(F.bin(F.size("words"))).alias("bits"),
    )
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    starts = F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    hashed = counted.withColumn("hashes", F.transform(starts, window)).drop("words")
    placed = F.transform("hashes", lambda h, i: F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(i.cast("long")))
    ordered = hashed.withColumn("ordered", F.sort_array(placed))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).cast("int")
    same = lambda x, y: (
        F.call_function("shiftrightunsigned", x, F.col("bits")) == F.call_function("shiftrightunsigned", y, F.col("bits"))
    ) & (F.get("hashes", place(x)) == F.get("hashes", place(y)))
    twice = F.filter(
        "ordered", lambda x, i: F.coalesce(same(x, F.get("ordered", i - 1)), F.lit(False)) | F.coalesce(same(x, F.get("ordered", i + 1)), F.lit(False))
    )
    found = ordered.withColumn("places", F.sort_array(F.transform(twice, place)))
    # A window adds the words that the one before it doesn't reach.
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a["words"] + F.least(F.lit(3), p - a["last"])).alias("words"), p.alias("last")),
        lambda a: a["words"].cast("long"),
    )
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", covered.alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """``measure`` with ``failed``: bit i is set if the document fails rule i."""
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(_rules().values())]
    return measure(docs).withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that fail
    nothing else, which the policy would keep without the rule."""
    broken = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    patterns = rows.groupBy(broken.alias("broken")).count()  # at most a row per set of rules
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r in POLICIES[policy]]))
    each = patterns.select("broken", "count", rules.alias("r")).select("broken", "count", "r.*")
    sum_if = lambda test: F.sum(F.when(test, F.col("count")).otherwise(0))
    return each.groupBy("rule").agg(
        sum_if(F.col("broken").bitwiseAND(F.col("bit")) != 0).alias("fails"), sum_if(F.col("broken") == F.col("bit")).alias("fails_only_this")
    )
