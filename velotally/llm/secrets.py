"""Secret scan with multipart credential linking.

Strong patterns are findings by themselves. Weak ones (an endpoint, a user name,
a bare 40-character key) are common in harmless text; they are reported only if
a complementary part lies in the same scope, that is, at most SCOPE code points
away. The link is an interval join of the findings of one text over cells of
SCOPE code points, evaluated inside the row: no shuffle, no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind -> (pattern, group whose length counts, its least length), in report order.
STRONG: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Weak kind -> (pattern, group, least length, kinds of which one must be near).
WEAK: dict[str, tuple[str, int, int, tuple[str, ...]]] = {
    "key40": (r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40, ("access",)),
    "endpoint": (r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 10, ("assign", "access")),
    "user": (r"""(?i:username|user|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 1, ("assign",)),
}
SCOPE = 200
#: Ends a match in the marked text; the same character in an input is replaced first.
MARK = "\x01"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of `pattern`, without the too short ones.

    Marks set around the matches split the text into gaps and matches by turns;
    a running sum of their lengths gives the positions.
    """
    marked = F.regexp_replace(text, pattern, MARK + "$0" + MARK)
    empty = F.array().cast(SPAN)

    def step(acc: Column, piece: Column) -> Column:
        size = F.char_length(piece)
        long_enough = size >= least if group == 0 else F.char_length(F.regexp_extract(piece, pattern, group)) >= least
        span = F.struct(
            acc["at"].alias("start"), F.lit(rank).alias("rank"), (acc["at"] + size).alias("end"), F.lit(kind).alias("kind")
        )
        return F.struct(
            (acc["at"] + size).alias("at"),
            (~acc["inside"]).alias("inside"),
            F.when(acc["inside"] & long_enough, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("spans"))
    return F.when(
        F.contains(marked, F.lit(MARK)), F.aggregate(F.split(marked, MARK), start, step, lambda acc: acc["spans"])
    ).otherwise(empty)


def _cells(spans: Column, reach: int) -> Column:
    """The cells of SCOPE code points that `spans` touch, widened by `reach` cells."""
    return F.array_distinct(
        F.flatten(
            F.transform(
                spans,
                lambda s: F.sequence(F.floor(s["start"] / SCOPE).cast("int") - reach, F.floor(s["end"] / SCOPE).cast("int") + reach),
            )
        )
    )


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with `secret_spans`, sorted by start, then kind as listed.

    A span has start, rank, end (code points, end exclusive) and kind. A null or
    empty text has none. All columns of `docs` stay; one already named
    `secret_spans` is replaced.
    """
    clean = F.translate(F.coalesce(F.col(text_col), F.lit("")), MARK, "\x02")
    kinds = {**STRONG, **{k: v[:3] for k, v in WEAK.items()}}
    found = docs.withColumn(
        "secret_spans", F.struct(*[_spans(clean, k, i, *v).alias(k) for i, (k, v) in enumerate(kinds.items())])
    )
    by = F.col("secret_spans")
    linked = [by[k] for k in STRONG]
    for kind, (*_, near) in WEAK.items():
        partners = F.concat(*[by[k] for k in near])

        def close(weak: Column, others: Column = partners) -> Column:
            return F.exists(others, lambda p: (p["start"] - weak["end"] <= SCOPE) & (weak["start"] - p["end"] <= SCOPE))

        cells = _cells(partners, 1)
        linked.append(
            F.when(
                (F.size(by[kind]) > 0) & (F.size(partners) > 0),
                F.filter(by[kind], lambda w: F.arrays_overlap(cells, _cells(F.array(w), 0)) & close(w)),
            ).otherwise(F.array().cast(SPAN))
        )
    return found.withColumn("secret_spans", F.sort_array(F.concat(*linked)))


def redact(docs: DataFrame, text_col: str = "text", instead: str = "[SECRET]") -> DataFrame:
    """`docs` with every reported span of `text_col` replaced; columns unchanged.

    Overlapping spans are replaced together, once. Null texts stay null.
    """
    found = find_secrets(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    # Of spans sorted by start, those that begin after all earlier ones have ended open a new gap.
    merged = F.aggregate(
        "secret_spans",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(
                (s["start"] >= acc["at"]),
                F.concat(acc["parts"], F.array(F.substring("text", acc["at"] + 1, s["start"] - acc["at"]), F.lit(instead))),
            ).otherwise(acc["parts"]).alias("parts"),
        ),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring("text", acc["at"] + 1, F.char_length("text"))),
    )
    text = F.when(F.size("secret_spans") > 0, merged).otherwise(F.col("text"))
    return found.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
