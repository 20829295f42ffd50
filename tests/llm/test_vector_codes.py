"""Vector codes against plain integer arithmetic, over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from wareshift.llm import vector_codes

SCHEMA = "id bigint, v array<double>, code string, row int"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = np.floor(vectors * 256).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].copy()
    for number in range(rounds + 1):
        far = np.square(cut[:, None] - books[None]).sum(-1)  # vector, entry, part
        codes, error = far.argmin(1), far.min(1).sum(-1)
        for p in range(parts if number < rounds else 0):
            for e in range(len(books)):
                mine = cut[codes[:, p] == e, p]
                if len(mine):
                    books[e, p] = mine.sum(0) // len(mine)
    return codes, error, books.swapaxes(0, 1)


@pytest.mark.parametrize("entries, rounds, spread", [(3, 2, 1.0), (64, 2, 0.02), (64, 6, 1.0), (40, 3, 500.0)])
def test_codes_match_plain_arithmetic(spark, entries, rounds, spread):
    rng = np.random.default_rng(entries + rounds)
    vectors = rng.standard_normal((900, 12)) * spread
    vectors[100:160] = vectors[3]  # copies and ties
    vectors[200:300] = np.round(vectors[200:300])
    rows = [(i, v.tolist(), "c", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 8]
    rows += [(1000 + i, v, "c", 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found, books = vector_codes.compress(table, "id", "v", parts=4, entries=entries, rounds=rounds)
    assert found.columns == ["id", "row", "code", "error"]
    codes, error, expected_books = plain_codes(vectors, 4, entries, rounds)
    assert (books == expected_books).all()
    assert {(r.id, bytes(r.code), r.error) for r in found.collect()} == {
        (i, bytes(codes[i].tolist()), error[i]) for i in range(len(vectors))}


def test_no_vectors(spark):
    found, books = vector_codes.compress(spark.createDataFrame([], SCHEMA), "id", "v")
    assert found.count() == books.size == 0
