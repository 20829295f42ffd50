"""Packed sequences over small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, empty
from wareshift.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_every_id_once_and_fit_their_sequences(spark):
    docs = documents(spark)
    pieces = packing.cut(docs, f"file://{FILE}", length=256)
    rows = packing.pack(pieces, groups=3, length=256).collect()
    exact = Tokenizer.from_file(FILE)
    expected = sorted((r.doc_id, [*exact.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.collect())
    documents_found, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert 0 < len(ids) <= 256
        documents_found.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    twice = documents_found.pop((3, len(expected[3][1])))  # this row stands there twice
    assert sorted(start for start, _ in twice) == sorted([*range(0, len(expected[3][1]), 256)] * 2)
    found = sorted((doc_id, sum((ids for _, ids in sorted(parts)), [])) for (doc_id, _), parts in documents_found.items())
    assert found == [e for e in expected if e[0] != 3]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_the_tree_finds_the_first_sequence_with_room():
    rng = random.Random(4)
    tree, plain = packing.Room(100), []
    for size in [100, 100] + [rng.randint(1, 100) for _ in range(2000)]:
        number = next((i for i, room in enumerate(plain) if room >= size), len(plain))
        if number == len(plain):
            plain.append(100)
        assert tree.place(size) == (number, 100 - plain[number])
        plain[number] -= size


@pytest.mark.parametrize("text", ["“quoted” – dash…", "Ελληνικά русский", "漢字かな交じり", "\U0001F600 ԰ ၠ᠎ẞ",
                                  "end<|endoftext|> of", "\x85\xa0  x\r\n\t", "á don't  we'LL", " " * 900_000 + "x"])
def test_ids_equal_those_of_the_exact_encoder(text):
    with open(FILE, encoding="utf-8") as file:
        source = file.read()
    ids = Tokenizer.from_str(source).encode(text, add_special_tokens=False).ids
    assert packing.encoder(source).encode(text).tolist() == ids


def test_nothing_to_pack(spark):
    assert packing.pack(packing.cut(empty(spark), f"file://{FILE}"), groups=1).count() == 0
