"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document and leaves its measurements and one
bit in ``failed``.  A policy is a version name and the rules it applies, that
is a bit mask, so policies can be changed or compared without reading a text
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.tables import let, words

# Rules in the order of their bits, and when a document fails each of them.
# All but the first two compare shares, so an empty text fails none of those.
# Distinct words grow slower than a text, about with the root of its length.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "100 * n_dup_lines > 60 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "letterless_words": "100 * n_letter_words < 60 * n_words",
    "few_distinct_words": "n_distinct_words < 2 * sqrt(n_words)",
}

# Policies by version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "length_and_repetition": ("too_few_words", "repeated_windows"),
    "full": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeat_words(ws: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(ws) - 3)
    windows = F.array_sort(F.transform(starts, lambda i: F.struct(
        F.xxhash64(ws[i], ws[i + 1], ws[i + 2]).alias("h"), i.alias("i"))))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, k: (
            (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"])))
        return F.size(F.array_distinct(F.flatten(F.transform(
            again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return F.when(F.size(ws) >= 4, let(windows, covered)).otherwise(0)


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed``, one bit per entry of ``RULES``.

    NULL and empty texts have no words and fail for that alone.  Existing
    columns named like a measurement are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, " \t\r\x0b\x0c", "")) > 0)

    def measured(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            _repeat_words(ws).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(ws)).cast("long").alias("n_distinct_words"),
            F.size(F.filter(ws, lambda w: F.lower(w) != F.upper(w))).cast("long").alias("n_letter_words"))

    measures = {
        "word_chars": F.length(F.translate(body, " \t\n\r\x0b\x0c", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long"),
    }
    of_words = ["n_words", "n_repeat_words", "n_distinct_words", "n_letter_words"]
    of_lines = ["n_lines", "n_dup_lines"]
    kept = df.drop("failed", *measures, *of_words, *of_lines)
    out = kept.select("*", let(words(F.col(text)), measured).alias("_w"), let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("_l"),
        *(c.alias(name) for name, c in measures.items()))
    out = out.select(*kept.columns, *measures, *(F.col(f"_w.{c}") for c in of_words), *(F.col(f"_l.{c}") for c in of_lines))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return out.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes the policy of that version."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame) -> DataFrame:
    """For each policy and rule: documents that the rule rejects, and that it alone rejects.

    Counts ledger rows by their bits first, so the texts are not read again.
    """
    spark = rows.sparkSession
    rules = spark.createDataFrame(
        [(version, rule, mask(chosen), mask((rule,))) for version, chosen in POLICIES.items() for rule in chosen],
        "policy string, rule string, mask long, bit long")
    counts = rows.groupBy("failed").agg(F.count("*").alias("n"))
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return (counts.join(F.broadcast(rules), F.col("failed").bitwiseAND(F.col("bit")) != 0, "right")
            .groupBy("policy", "rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rejected"),
                 F.coalesce(F.sum(F.when(hit == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_rejected_alone")))
