"""Quality rules as a bitmask ledger.

Every rule is evaluated once per text. The ledger keeps what was measured and
one bit per failed rule, so that any policy (a set of rules) can be applied,
compared or ablated later by bit operations, without reading a text again.

Everything is a column expression over one row: no shuffle, no skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Rule name -> condition under which a text fails. The position is the bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 5 * word_chars",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "exclamations": "2 * n_exclamations > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Policy version -> the rules that it enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": tuple(RULES),
}

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_exclamations",
)


def _count(text: Column, pattern: str) -> Column:
    """Characters of `text` in the one-character class `pattern`."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with MEASUREMENTS (all long).

    A null text counts as empty: every measurement is 0. Other columns of
    `docs` are dropped; repeated rows are measured each.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = base.select(
        "doc_id", "text",
        F.filter(F.split("text", BLANKS), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        _count(F.col("text"), r"\p{Lu}").alias("n_capitals"),
        _count(F.col("text"), "!").alias("n_exclamations"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # A window is known by the hash of its words' hashes.
    hashes = F.col("hashes")
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.col("n_words") - WINDOW)).otherwise(
        F.array().cast("array<int>")
    )
    windows = hashed.withColumn(
        "windows", F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    ).drop("hashes")
    # Equal windows are neighbours once sorted; most texts have none and skip the sort.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    ).drop("windows")
    near = F.col("ordered")
    found = ordered.withColumn(
        "found",
        F.sort_array(
            F.transform(
                F.filter(
                    near,
                    lambda x, i: F.coalesce(F.get(near, i + 1)["h"] == x["h"], F.lit(False))
                    | ((i > 0) & F.coalesce(F.get(near, i - 1)["h"] == x["h"], F.lit(False))),
                ),
                lambda x: x["at"],
            )
        ),
    ).drop("ordered")
    at = F.col("found")
    covered = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))).cast("long"))
    return found.withColumn("n_repeat_words", F.coalesce(_sum(covered), F.lit(0))).select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in MEASUREMENTS]
    )


def build_ledger(
    docs: DataFrame, rules: Mapping[str, str] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The measurements and `failed_bits`: bit i is set if rule i fails."""
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, test in enumerate(rules.values())]
    return measure(docs, id_col, text_col).withColumn(
        "failed_bits", reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(0).cast("long"))
    )


def mask(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules named in `policy`; an unknown name is an error."""
    names = list(rules)
    return sum(1 << names.index(rule) for rule in set(policy))


def passes(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails no rule of `policy`."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask(policy, rules)).cast("long")) == 0


def ablate(ledger: DataFrame, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """What each rule of `policy` does: (rule, failing, only_failing), in documents.

    `only_failing` documents would be kept if the rule were dropped. The ledger
    is first counted per bit pattern, of which there are at most 2^len(rules),
    so the shuffle and the rest do not grow with the corpus. An empty ledger
    gives no rows.
    """
    patterns = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask(policy, rules)).cast("long")).alias("bits")).agg(
        F.count("*").alias("n")
    )
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r], rules)).cast("long").alias("bit")) for r in policy]))
    return (
        patterns.select("bits", "n", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_failing"),
        )
    )
