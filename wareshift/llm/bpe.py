"""Byte-pair encoding by a deterministic automaton over tokens.

The merge list is compiled once.  Each merge ``u + v`` adds a gadget: a new arc
labelled ``uv``, and a bar between ``u`` and ``v``, since wherever both are still
whole at that merge they would have become ``uv``.  A state is the token read
last; from it an arc may follow unless a gadget bars the two.  Of all ways to
split a word into arcs, exactly one passes every bar, and it is the split that
applying the merges in order gives.  So encoding walks arcs through the word,
longest first, and steps back from places that lead nowhere; decoding joins the
arcs' labels.

A tokenizer file is at most a few MB and is read by Spark, so it may lie in any
store Spark reads.  A null or empty text has no tokens.  The strings of added
tokens in a text become those tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

FILE = "byte_bpe_50k.json"
CACHED_WORDS = 1 << 19
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: From here on, releases of Unicode differ in which characters are letters.
RECENT = re.compile("[\u0530-\U0010FFFF]")
NO_LIMIT = 1 << 60


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """Encoder and decoder compiled from the text of a byte-level BPE tokenizer file."""

    def __init__(self, source: str) -> None:
        parsed = json.loads(source)
        names = _byte_names()
        ids = {bytes(names[c] for c in token): i for token, i in parsed["model"]["vocab"].items()}
        self.labels = {i: label for label, i in ids.items()}
        self.bars: dict[tuple[int, int], int] = {}
        # The parts at a token's edge, each with the merge that used it up.
        self.right_edge = {i: [(i, NO_LIMIT)] for i in self.labels}
        self.left_edge = {i: [(i, NO_LIMIT)] for i in self.labels}
        self.arcs = {label: i for label, i in ids.items() if len(label) == 1}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            left, right = (bytes(names[c] for c in part) for part in (left, right))
            self._add_gadget(rank, ids[left], ids[right], ids[left + right], left + right)
        self.longest = max(map(len, self.arcs))
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.labels |= {i: content.encode() for content, i in self.added.items()}
        self.split_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.follows: dict[tuple[int, int], bool] = {}
        self.words = _WordCache(self)
        self.exact_split = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def _add_gadget(self, rank: int, left: int, right: int, joined: int, label: bytes) -> None:
        self.bars.setdefault((left, right), rank)
        if label not in self.arcs:
            self.arcs[label] = joined
            self.right_edge[joined] = [(joined, NO_LIMIT), (right, rank)] + self.right_edge[right][1:]
            self.left_edge[joined] = [(joined, NO_LIMIT), (left, rank)] + self.left_edge[left][1:]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether the arc ``token`` leaves the state ``last``."""
        known = self.follows.get((last, token))
        if known is None:
            # Equal ranks mean one merge at overlapping places, where the left one comes first.
            known = not any(
                rank < used_left and rank <= used_right
                for a, used_left in self.right_edge[last] for b, used_right in self.left_edge[token]
                if (rank := self.bars.get((a, b))) is not None)
            if len(self.follows) >= CACHED_WORDS:
                self.follows.clear()
            self.follows[last, token] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The one path of arcs through ``word``."""
        path, ends, dead = [], [0], set()
        reach = self.longest
        while ends[-1] < len(word):
            at = ends[-1]
            for size in range(min(reach, len(word) - at), 0, -1):
                token = self.arcs.get(word[at:at + size])
                if (token is not None and at + size not in dead
                        and (not path or self.may_follow(path[-1], token))):
                    path.append(token)
                    ends.append(at + size)
                    reach = self.longest
                    break
            else:
                dead.add(ends.pop())
                path.pop()
        return path

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit integers."""
        out, at = [], 0
        for found in self.split_added.finditer(text):
            out += [self._encode_plain(text[at:found.start()]), np.uint32(self.added[found[0]]).tobytes()]
            at = found.end()
        out.append(self._encode_plain(text[at:] if at else text))
        return b"".join(out)

    def _encode_plain(self, text: str) -> bytes:
        if RECENT.search(text):
            words = [text[a:b] for _, (a, b) in self.exact_split.pre_tokenize_str(text)]
        else:
            words = WORDS.findall(text)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.labels.__getitem__, tokens)).decode("utf-8", "replace")


class _WordCache(dict):
    """Encoded words; emptied when full, as new words never stop coming."""

    def __init__(self, automaton: Automaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.automaton.encode_word(word.encode()), "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


_compiled: dict[str, Automaton] = {}


def automaton(source: str) -> Automaton:
    """The compiled form of a tokenizer file's text; a Python process compiles each file once."""
    name = hashlib.sha256(source.encode()).hexdigest()
    if name not in _compiled:
        _compiled[name] = Automaton(source)
    return _compiled[name]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def _lists(machine: Automaton, ids: list[bytes]) -> dict[str, pa.Array]:
    ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
    return {"token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))}


def _decoded_digest(machine: Automaton, ids: list[bytes]) -> dict[str, pa.Array]:
    return {"decoded_sha256": pa.array([hashlib.sha256(machine.decode(i).encode()).hexdigest() for i in ids], pa.string())}


def encode(docs: DataFrame, path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``token_ids`` (array of int) of every row."""
    return _map_texts(docs, path, id_column, text, "token_ids array<int>", _lists)


def decode(encoded: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """The id and ``text`` of every row of ``encode``'s result."""
    source = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(encoded.sparkSession, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(source.value)
        for batch in batches:
            texts = [machine.decode(np.array(ids or [], "<u4").tobytes()) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch({id_column: batch.column(0), "text": pa.array(texts, pa.string())})

    rows = encoded.select(F.col(f"`{id_column}`"), "token_ids")
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, text string")


def digests(docs: DataFrame, path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``encode``, with the number of tokens and SHA-256 digests of the ids and of the text decoded from them."""
    def summed(machine: Automaton, ids: list[bytes]) -> dict[str, pa.Array]:
        return {"n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string())} | _decoded_digest(machine, ids)

    return _map_texts(docs, path, id_column, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", summed)


def _map_texts(docs: DataFrame, path: str, id_column: str, text: str, schema: str, columns) -> DataFrame:
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(docs.sparkSession, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(source.value)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch[first:first + 256]
                ids = [machine.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.record_batch({id_column: part.column(0)} | columns(machine, ids))

    rows = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text}`").cast("string"))
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, {schema}")


def _file(folder: str | None) -> str:
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE)
    return f"file://{path}" if path.startswith("/") else path


def encode_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every row, and the SHA-256 digest of the text decoded from them.

    ``tokenizers`` is the vocabulary file's folder.
    """
    coded = _map_texts(docs, _file(tokenizers), "doc_id", "text", "token_ids array<int>, decoded_sha256 string",
                       lambda machine, ids: _lists(machine, ids) | _decoded_digest(machine, ids))
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", "decoded_sha256")


def tokenize_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``; ``tokenizers`` is the vocabulary file's folder."""
    return digests(spark.read.parquet(f"{folder}/documents.parquet"), _file(tokenizers))
