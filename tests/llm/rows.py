"""Small made-up tables with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size int, removed_lines int"


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else
                    "".join(rng.choice(["ta", "ri", "mo", "sel", "en", "ku"]) for _ in range(3))
                    for _ in range(words))


def documents(spark, seed: int = 1):
    """Prose, exact and near copies, ties, nulls, empty and long texts, and columns with clashing names."""
    rng = random.Random(seed)
    texts = ["\n".join(_prose(rng, rng.randint(12, 40)) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    texts += texts[:4]
    for text in texts[4:10]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "one", "Two words", "a b c d", "same " * 300, "x" * 5000, _prose(rng, 20000)]
    rows = [(i, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "r", 1, 2)
            for i, text in enumerate(texts)]
    rows.append(rows[3])
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
