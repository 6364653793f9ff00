"""Quality rules kept as a ledger of failure bits.

Every rule is measured and tested once per document. The ledger stores the
measurements and one bit per failed rule, so that a policy (a version name and the
rules it enforces) is a bit mask: trying another policy, or asking what one rule
removes on its own, reads the ledger and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.text import WHITE_SPACE, split_words, with_window_hashes

REPEAT_WINDOW = 8

# Rule name -> failure condition over the measurements, in bit order. New rules go at
# the end, as stored ledgers keep the meaning of their bits.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
    "upper_case": "10 * n_upper > 4 * word_chars",
    "word_length": "word_chars > 25 * n_words",
}

# Rules that decide on their own, under every policy.
BASE_RULES = ("too_few_words", "repeated_passages")

POLICIES: dict[str, tuple[str, ...]] = {
    "2024-06": (*BASE_RULES, "symbol_heavy", "repeated_lines"),
    "2025-01": (*BASE_RULES, "symbol_heavy", "repeated_lines", "upper_case", "word_length"),
}

CURRENT_POLICY = "2025-01"


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in set(rules))


def _repeat_words() -> Column:
    """Words lying in 8-word windows that occur twice or more, from `_windows`."""
    windows = F.col("_windows")
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), ranked)


def _covered(starts: Column) -> Column:
    steps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)


def measure(documents: DataFrame) -> DataFrame:
    """doc_id with one column per measurement of the whole text.

    Null and blank texts measure 0 throughout. Repeated rows are measured one by one,
    and other columns of `documents` are ignored.
    """
    text = F.col("_text")
    ranked, starts = F.col("_ranked"), F.col("_starts")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeated = F.filter(ranked, lambda w, i: same(F.get(ranked, i + 1), w) | ((i > 0) & same(F.get(ranked, F.greatest(i - 1, F.lit(0))), w)))
    dropped = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("bigint")
    parts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).withColumns(
        {"_words": split_words(text), "_lines": lines}
    )
    return (
        with_window_hashes(parts, "_words", "_windows")
        .withColumn("_ranked", _repeat_words())
        .withColumn("_starts", F.array_sort(F.transform(repeated, lambda w: w["i"])))
        .select(
            "doc_id",
            F.size("_words").cast("bigint").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
            dropped(r"[#*$%&|<>]+").alias("n_symbols"),
            dropped(r"\p{Lu}+").alias("n_upper"),
            F.size("_lines").cast("bigint").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(_covered(starts), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        )
    )


def ledger(documents: DataFrame) -> DataFrame:
    """The measurements of `measure` and `failures`, a bigint with one bit per failed rule."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    return measure(documents).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("bigint"))


def apply_policy(entries: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Ledger entries with `base_failed` and the policy's verdict `kept`."""
    failed = lambda rules: F.col("failures").bitwiseAND(F.lit(rule_mask(rules))) != 0
    return entries.withColumns({"base_failed": failed(BASE_RULES), "kept": ~failed(POLICIES[version])})


def ablation(entries: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only this rule removes.

    `also_fails` has the bits of every policy rule that some document fails together
    with this one. All figures come from one aggregation over distinct failure masks.
    """
    mask = rule_mask(POLICIES[version])
    enforced = F.col("failures").bitwiseAND(F.lit(mask))
    masks = entries.groupBy(enforced.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("bigint").alias("bit")) for r in POLICIES[version])))
    return (
        masks.withColumn("r", rules)
        .filter(F.col("failed").bitwiseAND(F.col("r.bit")) != 0)
        .groupBy("r.rule")
        .agg(
            F.sum("n").alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
            F.bit_or(F.col("failed").bitwiseXOR(F.col("r.bit"))).alias("also_fails"),
        )
    )
