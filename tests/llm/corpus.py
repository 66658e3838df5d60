"""Small made-up corpora with the odd rows that the operators must cope with."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, score string, shard string, n_tokens string, spans string"


def sentence(rng: random.Random, n: int) -> str:
    parts = ["ka", "lo", "mi", "ter", "su", "na", "vel", "dor", "in", "esh"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def texts(seed: int = 5) -> list[str | None]:
    """Plain, copied, edited, repeated, empty, very short and very long texts."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.randint(20, 200)) for _ in range(40)]
    copies = [plain[0]] * 6 + [plain[1].upper()]
    edited = []
    for k in range(30):
        words = plain[2].split()
        words[rng.randrange(len(words))] = f"changed{k}"
        edited.append(" ".join(words))
    quoting = [f"{sentence(rng, 15)}\n{plain[3]}\n{sentence(rng, 15)}" for _ in range(5)]
    odd = [None, "", " \t\n", "one", "two words", "1234 --- 5678", "é", "a" * 3000, "ab " * 500, "line\nline\nline", plain[4] + "\n" + plain[4],
           sentence(rng, 20_000)]
    return plain + copies + edited + quoting + odd


def documents(spark, rows: list[str | None] | None = None):
    """A documents table with extra columns whose names the operators use themselves."""
    rows = texts() if rows is None else rows
    langs, sources = ("en", "de", None), ("big", "big", "small", None)
    data = [(k, t, langs[k % 3], sources[k % 4], "x", "x", "x", "x", "x") for k, t in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)
