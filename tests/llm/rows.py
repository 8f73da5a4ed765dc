"""Small texts that several tests share. All of them are made up for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " ", "\n\n", "a", "The cat", "é ü \U0001f600 ß", "x " * 3000, "\x01\x02 \x00", "<s>[INST]\\</s>"]


def documents(spark, texts, extra=False):
    """documents rows (doc_id, text, lang, source, n_chars) from 0 upwards."""
    rows = [(i, t, None if i % 3 else "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.selectExpr("*", "1 as n_words", "'x' as kept", "0 as score", "7L as bits") if extra else docs


def prose(seed, n, words=None):
    """`n` random words of a small invented language."""
    rng = random.Random(seed)
    words = words or ["".join(rng.choice(["ba", "lo", "mi", "ter", "on"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    return " ".join(rng.choice(words) for _ in range(n))
