"""Pack the token ids of documents into training sequences of one length.

Every document is encoded, closed with an end token and cut into full pieces and
a rest.  The pieces are dealt at random into groups, and each group is packed by
itself: largest piece first, each into the first sequence with room for it.  A
tournament tree over the room left in the group's sequences finds that sequence
in logarithmic time.  Spark sorts a group, so its pieces stream past the tree,
and only the tree is held in memory.

A null or empty text is packed as its end token.  Pieces that are equal in every
respect may swap places; apart from that, the result depends on the rows alone,
never on how Spark read them.  An empty table gives no pieces.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from wareshift.llm import bpe

SEQUENCE = 2048
END = 1
GROUP_PIECES = 1 << 15
#: Characters that are letters or digits in some releases of Unicode only.
UNSETTLED = re.compile("[\u0530-\u1FFF\u2070-\u3040\u3097-\u4DFF\u9FA6-\U0010FFFF]")


class Encoder:
    """Token ids of texts under a byte-level BPE tokenizer file.

    The fast encoder splits words by another release of Unicode and gives up on
    endless white space; the exact one takes the texts where that matters.
    """

    def __init__(self, source: str) -> None:
        self.exact = Tokenizer.from_str(source)
        self.exact.no_truncation()
        self.exact.no_padding()
        parsed = json.loads(source)
        byte_of = dict(zip(sorted(pre_tokenizers.ByteLevel.alphabet()), _bytes_by_name()))
        added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if token not in added}
        self.fast = tiktoken.Encoding("given", pat_str=bpe.WORDS.pattern, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        if not UNSETTLED.search(text):
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


def _bytes_by_name() -> list[int]:
    """The bytes that the alphabet of a byte-level vocabulary stands for, in the alphabet's order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return own + [b for b in range(256) if b not in own]


_encoders: dict[str, Encoder] = {}


def encoder(source: str) -> Encoder:
    """The encoder for a tokenizer file's text; a Python process builds each once."""
    name = hashlib.sha256(source.encode()).hexdigest()
    if name not in _encoders:
        _encoders[name] = Encoder(source)
    return _encoders[name]


class Room:
    """Sequences with the room left in them, under a tournament tree of the largest room."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.leaves = 1
        self.most = [capacity, capacity]  # node i has the children 2i and 2i + 1

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` tokens into the first sequence with room; returns its number and the offset there."""
        while self.most[1] < size:
            self._double()
        node, most = 1, self.most
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        offset = self.capacity - most[node]
        sequence = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            largest = max(most[2 * node], most[2 * node + 1])
            if most[node] == largest:
                break
            most[node] = largest
        return sequence, offset

    def _double(self) -> None:
        """Set the tree beside as many unused sequences under a new root."""
        grown, width = [self.capacity, self.capacity], 1
        while width <= self.leaves:
            grown += self.most[width:2 * width] + [self.capacity] * width
            width *= 2
        self.most, self.leaves = grown, 2 * self.leaves


def cut(docs: DataFrame, path: str, id_column: str = "doc_id", text: str = "text",
        length: int = SEQUENCE, end: int = END) -> DataFrame:
    """Every document's ids in pieces of ``length`` and a rest.

    Returns the id, ``start`` (ids before the piece), ``doc_tokens`` (ids of the document with its
    end token) and ``token_ids``, the piece's ids as little-endian 32-bit integers.
    """
    source = docs.sparkSession.sparkContext.broadcast(bpe.read_tokenizer(docs.sparkSession, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = encoder(source.value)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch[first:first + 256]
                rows, starts, totals, pieces = [], [], [], []
                for row, content in enumerate(part.column(1).to_pylist()):
                    ids = np.append(machine.encode(content or ""), np.uint32(end)).astype("<u4")
                    for start in range(0, len(ids), length):
                        rows.append(row)
                        starts.append(start)
                        totals.append(len(ids))
                        pieces.append(ids[start:start + length].tobytes())
                yield pa.record_batch({id_column: part.column(0).take(pa.array(rows, pa.int32())),
                                       "start": pa.array(starts, pa.int64()), "doc_tokens": pa.array(totals, pa.int64()),
                                       "token_ids": pa.array(pieces, pa.binary())})

    rows = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text}`").cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, start bigint, doc_tokens bigint, token_ids binary")


def pack(pieces: DataFrame, groups: int, length: int = SEQUENCE, seed: int = 0) -> DataFrame:
    """Place pieces, as ``cut`` returns them, into sequences of ``length``.

    Adds ``sequence_id`` and the piece's ``offset`` in it; the pieces of a sequence follow one another from 0.
    ``groups`` is the number of groups packed apart, each small enough for the room in its sequences to be
    held in memory.
    """
    columns = pieces.columns
    size = F.octet_length("token_ids") / 4
    by = [F.col(f"`{c}`") for c in columns]
    dealt = (pieces.select(*by, F.pmod(F.xxhash64(F.lit(seed), *by), F.lit(groups)).cast("int").alias("group"))
                   .repartitionById(groups, F.col("group"))
                   .sortWithinPartitions("group", size.desc(), *by))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, room = None, Room(length)
        for batch in batches:
            sequences, offsets = [], []
            sizes = [len(ids) // 4 for ids in batch.column("token_ids").to_pylist()]
            for group, tokens in zip(batch.column("group").to_pylist(), sizes):
                if group != current:
                    current, room = group, Room(length)
                sequence, offset = room.place(tokens)
                sequences.append((group << 32) + sequence)
                offsets.append(offset)
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                  [*columns, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return dealt.mapInArrow(place, schema)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all ``documents``; ``tokenizers`` is the folder of the vocabulary file."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], bpe.FILE)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.col("text")))).first()
    groups = max(1, math.ceil((rows + (size or 0) / SEQUENCE) / GROUP_PIECES))  # no text has more ids than bytes
    packed = pack(cut(docs, f"file://{path}" if path.startswith("/") else path), groups)
    return packed.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
