"""Language-model scores by context-tree weighting over bytes.

Each byte is predicted as eight binary choices.  A choice is estimated by
Krichevsky-Trofimov counts in the contexts of the last 0, 1, ... ``DEPTH``
bytes, and the estimates of all depths are mixed with the weights that the
training texts give them.  Counts cover every training text.  Every context that
training saw at least ``LEAST`` times has a node, so the tree grows with the
corpus; rarer contexts count towards their shorter ones.

The tree stays distributed.  Texts are packed into slices, and each slice lists
its distinct byte sequences once.  Sequences whose last ``TOP + 1`` bytes before
the predicted one agree meet in one group, which holds the nodes below these
bytes and answers every slice with the probabilities it asked for.  Only the
``TOP`` upper levels, whose size the alphabet bounds, pass through the driver.

The word counts behind the plain unigram score stay distributed, too: each slice
asks once for every distinct word that it has, however many of its texts do.

A-Z count as a-z.  A null or empty text is its end alone.  Repeated rows are
scored alike.  With nothing to train on, every byte has the same probability.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.llm.tokens import mix, row_slices, text_buffers, word_hashes
from wareshift.session import cut_lineage, new_run_folder

DEPTH = 6
TOP = 2
LEAST = 2
#: Bytes of text in a slice, and in the pieces that it is worked through in.
SLICE, PIECE = 16 << 20, 1 << 20
SMOOTHING = 0.1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Stands for the end of a text among the word hashes.
END = mix(np.array([1], np.uint64))[0]
_BYTE = np.uint64(8)


def _give_back() -> None:
    """Return freed memory to the system: idle Python workers stay beside those of the next stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory and have it
    if trim:
        trim(0)


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one row of bytes with ``DEPTH`` zeros between; the places to predict and their texts.

    The zero after a text is its end and is predicted too.
    """
    data, offsets = text_buffers(texts)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(texts)), sizes)
    stream = np.zeros(len(data) + DEPTH * (len(texts) + 1), np.uint8)
    stream[np.arange(len(data)) + DEPTH * (row + 1)] = _LOWER[data]
    wanted = np.repeat(np.arange(len(texts)), sizes + 1)
    return stream, np.arange(len(wanted)) + DEPTH + (DEPTH - 1) * wanted, wanted


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for first, last in row_slices(batch.column(0)):
            texts = batch.column(0)[first:last]
            parts.append(np.unique(np.append(word_hashes(texts)[0], np.full(len(texts), END)), return_counts=True))
        if parts:
            keys, n = _sum_up(parts)
            yield pa.record_batch({"key": keys.view(np.int64), "n": n.astype(np.int64)})


def _sum_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts in order, with the sums of their numbers."""
    keys = np.concatenate([p[0] for p in parts])
    order = np.argsort(keys, kind="stable")  # merges parts that are in order already
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(np.concatenate([p[1] for p in parts])[order], new) if len(new) else np.zeros(0)


def _once(parts: list[np.ndarray]) -> np.ndarray:
    """The distinct keys of all parts in order."""
    keys = np.concatenate(parts)
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def _pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of about ``SLICE`` bytes of text each, as compressed Arrow streams."""
    number, parts, size = TaskContext.get().partitionId() << 24, [], 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(parts).combine_chunks())
        return pa.record_batch({"slice": pa.array([number], pa.int64()), "n_bytes": pa.array([size], pa.int64()),
                                "packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        for first, last in row_slices(batch.column(2), PIECE):
            parts.append(batch[first:last])
            size += int(text_buffers(batch.column(2)[first:last])[1][-1])
            if size >= SLICE:
                yield packed()
                number, parts, size = number + 1, [], 0
                _give_back()
    if parts:
        yield packed()
        parts.clear()
    _give_back()


def _unpack(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks().to_batches()[0]


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice, its distinct words and the end."""
    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts = _unpack(packed).column(2)
            parts = [_once([word_hashes(texts[first:last])[0]]) for first, last in row_slices(texts)]
            keys = _once([*parts, np.array([END])])
            yield pa.record_batch({"slice": np.full(len(keys), number, np.int64), "key": keys.view(np.int64)})
            del texts, parts, keys
            _give_back()


def _sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By pieces: the sequence at each place to predict, and its text."""
    for first, last in row_slices(texts, PIECE):
        yield _piece_sequences(texts[first:last], first)  # holds nothing of a piece once it is handed over


def _piece_sequences(texts: pa.Array, first: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence has the byte to predict lowest and the one just before it highest,
    so that sequences in order are a tree in order.
    """
    stream, at, row = _stream(texts)
    at -= DEPTH
    row += first
    keys = np.zeros(len(stream) - DEPTH, np.uint64)
    for back in (*range(1, DEPTH + 1), 0):
        keys <<= _BYTE
        keys |= stream[DEPTH - back:len(stream) - back]
    return keys[at], row


def _distinct(texts: pa.Array, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences in order, and how often the training texts have them."""
    parts = []
    for keys, row in _sequences(texts):
        coded = np.sort(keys << np.uint64(1) | trains[row])
        keys = coded >> np.uint64(1)
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        parts.append((keys[new], np.add.reduceat(coded & np.uint64(1), new).astype(float)))
        del keys, row, coded, new
        if len(parts) == 4:
            parts = [_sum_up(parts)]
    return _sum_up(parts)


def _by_group(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts ``keys`` group by group, and where each group begins."""
    group = (mix(keys >> np.uint64(8 * (DEPTH - TOP))) % np.uint64(groups)).astype(np.int64)
    return np.argsort(group, kind="stable"), np.append(0, np.cumsum(np.bincount(group, minlength=groups)))


def _list_sequences(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """For each slice and group, the distinct sequences and how often training texts have them."""
    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = _unpack(packed)
            trains = ~rows.column(1).to_numpy(zero_copy_only=False)
            keys, n = _distinct(rows.column(2), trains)
            order, ends = _by_group(keys, groups)
            used = np.flatnonzero(np.diff(ends))
            lists = [_squeeze(keys[order[ends[g]:ends[g + 1]]], n[order[ends[g]:ends[g + 1]]]) for g in used]
            yield pa.record_batch({"group": used.astype(np.int32), "slice": np.full(len(used), number, np.int64),
                                   "size": np.diff(ends)[used], "list": pa.array(lists, pa.binary())})
            del rows, keys, n, order, lists
            _give_back()


def _squeeze(keys: np.ndarray, n: np.ndarray) -> bytes:
    """Compressed steps between sorted keys, and numbers, with bytes of the same rank together."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = [x.view(np.uint8).reshape(len(keys), 8).T.tobytes() for x in (steps, n.astype(np.uint64))]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _expand(data: pa.Scalar, size: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 16 * size, codec="zstd"), np.uint8).reshape(2, 8, size)
    steps, n = (np.ascontiguousarray(x.T).view(np.uint64).ravel() for x in planes)
    return np.cumsum(steps, dtype=np.uint64), n.astype(float)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, from eight places further on."""
    low = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - low


def _block_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of Krichevsky-Trofimov for blocks with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


class _Level:
    """The binary choices in all contexts of one depth.

    A choice's key is its context and, in the lowest byte, a one followed by the
    bits already known.  ``below`` has, by choice, the sums over the nodes one byte
    deeper: their zeros, ones and log probabilities.
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> None:
        self.keys, self.zeros, self.ones = keys, zeros, ones
        context = np.cumsum(keys & np.uint64(255) == 1) - 1  # each begins with the choice of the first bit
        self.node = (zeros + ones)[keys & np.uint64(255) == 1][context] >= LEAST
        own = _block_log(zeros, ones)
        if below is None:
            self.weight, self.total = np.ones_like(own), own
        else:
            apart = below[2] + _block_log(zeros - below[0], ones - below[1])  # and what follows rarer contexts
            self.total = np.logaddexp(own, apart) - np.log(2)
            self.weight = np.exp(own - np.log(2) - self.total)

    def sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the choices in contexts one byte shorter, and five sums for each."""
        shorter = self.keys >> np.uint64(16) << _BYTE | self.keys & np.uint64(255)
        keys, self.parent = np.unique(shorter, return_inverse=True)
        values = (self.zeros, self.ones, self.zeros * self.node, self.ones * self.node, self.total * self.node)
        return keys, np.array([np.bincount(self.parent, v, minlength=len(keys)) for v in values])

    def mix(self, mixed: np.ndarray, left: np.ndarray, one: np.ndarray, root: bool = False) -> tuple[np.ndarray, ...]:
        """From the level above, by choice: the mixture so far, the weight left, and the probability of a one."""
        here = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        one = np.where(self.node | root, mixed + left * here, one)
        return mixed + left * self.weight * here, left * (1 - self.weight), one


def _levels(level: _Level, depth: int) -> list[_Level]:
    """``level`` and all above it up to ``depth`` steps."""
    out = [level]
    for _ in range(depth):
        keys, sums = out[-1].sums()
        out.append(_Level(keys, sums[0], sums[1], sums[2:]))
    return out


def _subtree(keys: np.ndarray, n: np.ndarray) -> tuple[list[_Level], np.ndarray]:
    """The levels from ``DEPTH`` to ``TOP + 1`` bytes, and the place of each sequence's eight choices."""
    byte = keys & np.uint64(255) | np.uint64(256)
    choices = np.concatenate([keys >> _BYTE << _BYTE | byte >> np.uint64(8 - bit) for bit in range(8)])
    ones = np.concatenate([byte >> np.uint64(7 - bit) & np.uint64(1) for bit in range(8)]) * np.tile(n, 8)
    found, place = np.unique(choices, return_inverse=True)
    both = np.bincount(place, np.tile(n, 8), minlength=len(found))
    ones = np.bincount(place, ones, minlength=len(found))
    return _levels(_Level(found, both - ones, ones, None), DEPTH - TOP - 1), place.reshape(8, -1)


def _gather(lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of a group and how often training texts have them."""
    waiting, held = [], 0
    for size, data in zip(lists["size"].to_pylist(), lists["list"]):
        waiting.append(_expand(data, size))
        held += size
        if held >= 1 << 21:
            waiting = [_sum_up(waiting)]
            held = 0
    return _sum_up(waiting)


def _together(lists: pa.Table) -> pa.Table:
    """A group's lists in one row."""
    rows = lists.select(["slice", "size", "list"]).combine_chunks().to_struct_array().combine_chunks()
    return pa.table({"group": lists["group"][:1], "lists": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)})


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        for group, lists in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield group, pa.Table.from_struct_array(lists.values)


def _upper_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each group adds to the choices in contexts of ``TOP`` bytes."""
    for _, lists in _apart(batches):
        levels, _ = _subtree(*_gather(lists))
        keys, sums = levels[-1].sums()
        yield pa.record_batch({"key": keys.view(np.int64)} | {f"s{i}": x for i, x in enumerate(sums)})
        del levels, keys, sums
        _give_back()


def _upper_levels(sums: pa.Table) -> tuple[np.ndarray, ...]:
    """Choices in contexts of ``TOP`` bytes, with what ``_Level.mix`` gives for them."""
    sums = sums.sort_by("key")
    values = np.array([sums[f"s{i}"].to_numpy() for i in range(5)])
    levels = _levels(_Level(sums["key"].to_numpy().view(np.uint64), values[0], values[1], values[2:]), TOP)
    start = len(levels[-1].keys)
    state = levels[-1].mix(np.zeros(start), np.ones(start), np.zeros(start), root=True)
    for level in levels[-2::-1]:
        state = level.mix(*(x[level.parent] for x in state))
    return levels[0].keys, *state


def _answer(batches: Iterator[pa.RecordBatch], upper: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """For each slice's list, the log10 probabilities of its sequences' last bytes."""
    for group, lists in _apart(batches):
        keys, n = _gather(lists)
        levels, place = _subtree(keys, n)
        above = np.searchsorted(upper[0], levels[-1].sums()[0])
        state = [x[above] for x in upper[1:]]
        for level in levels[::-1]:
            state = level.mix(*(x[level.parent] for x in state))
        bits = np.array([keys >> np.uint64(7 - bit) & np.uint64(1) for bit in range(8)]) == 1
        logs = np.log10(np.where(bits, state[2][place], 1 - state[2][place])).sum(axis=0).astype(np.float32)
        for number, size, data in zip(lists["slice"].to_pylist(), lists["size"].to_pylist(), lists["list"]):
            planes = logs[np.searchsorted(keys, _expand(data, size)[0])].view(np.uint8).reshape(size, 4).T.tobytes()
            yield pa.record_batch({"slice": pa.array([number], pa.int64()), "key": pa.array([group], pa.int64()),
                                   "n": pa.array([size], pa.int64()),
                                   "logs": pa.array([pa.compress(planes, codec="zstd", asbytes=True)], pa.binary())})
        del keys, n, levels, place, above, state, bits, logs
        _give_back()


def _tree_scores(texts: pa.Array, answers: pa.Table, groups: int) -> np.ndarray:
    """Log10 probability of each text with its end."""
    parts = []
    for places, row in _sequences(texts):
        parts.append(_once([places]))
        del places, row
        if len(parts) == 4:
            parts = [_once(parts)]
    keys = _once(parts)
    answers, parts = answers.sort_by("key"), []
    for size, data in zip(answers["n"].to_pylist(), answers["logs"]):
        planes = np.frombuffer(pa.decompress(data.as_buffer(), 4 * size, codec="zstd"), np.uint8).reshape(4, size)
        parts.append(np.ascontiguousarray(planes.T).view(np.float32).ravel())
    logs, out = np.empty(len(keys), np.float32), np.zeros(len(texts))
    logs[_by_group(keys, groups)[0]] = np.concatenate(parts)
    del answers, parts
    for places, row in _sequences(texts):
        for first in range(row[0], row[-1] + 1, 256):  # a text's number among 256 fits below its sequences
            begin, end = np.searchsorted(row, (first, first + 256))
            coded = places[begin:end] << _BYTE | (row[begin:end] - first).astype(np.uint64)
            coded.sort()  # in order, the search stays in the cache
            sums = np.bincount((coded & np.uint64(255)).view(np.int64), logs[np.searchsorted(keys, coded >> _BYTE)])
            out[first:first + len(sums)] = sums
        del places, row, coded
    return out


def score_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row, having learned from those whose id has ``crc32(id) % 10 != 0``.

    Returns the id, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word counts), ``score`` (under the context
    tree) and ``bits_per_byte``.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), (F.crc32(key) % 10 == 0).alias("held_out"),
                       F.col(f"`{text}`").cast("string").alias("text"))
    words = cut_lineage(docs.where(~F.col("held_out")).select("text").mapInArrow(_count_words, "key bigint, n bigint")
                            .groupBy("key").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    folder = new_run_folder(spark, "text-scores")
    docs.mapInArrow(_pack_slices, "slice bigint, n_bytes bigint, packed binary").write.parquet(f"{folder}/slices")
    slices = spark.read.parquet(f"{folder}/slices")
    size = slices.agg(F.sum("n_bytes")).first()[0] or 0
    groups = 1 + int((size / (1 << 18)) ** 0.5)  # distinct sequences grow more slowly than the texts
    slices.select("slice", "packed").mapInArrow(
        lambda batches: _list_sequences(batches, groups), "group int, slice bigint, size bigint, list binary") \
        .groupBy("group").applyInArrow(_together, "group int, lists array<struct<slice: bigint, size: bigint, list: binary>>") \
        .write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    sums = [f"s{i}" for i in range(5)]
    upper = (lists.mapInArrow(_upper_sums, "key bigint, " + ", ".join(f"{x} double" for x in sums))
                  .groupBy("key").agg(*[F.sum(x).alias(x) for x in sums]).toArrow())
    upper = spark.sparkContext.broadcast(_upper_levels(upper) if len(upper) else None)
    # A slice gets two kinds of answers: a group's number and size with logs, and a word with its count and no logs.
    counts = slices.select("slice", "packed").mapInArrow(_list_words, "slice bigint, key bigint").join(words, "key")
    answers = lists.mapInArrow(lambda batches: _answer(batches, upper.value),
                               "slice bigint, key bigint, n bigint, logs binary") \
        .unionByName(counts.withColumn("logs", F.lit(None).cast("binary")))
    unit = np.log10(total + SMOOTHING * (distinct + 1))

    def score(packed: pa.Table, answers: pa.Table) -> pa.Table:
        batch, out = _unpack(packed["packed"][0]), []
        counts = answers.filter(answers["logs"].is_null()).select(["key", "n"]).sort_by("key")
        keys = counts["key"].to_numpy()
        logs = np.log10(np.append(counts["n"].to_numpy(), 0) + SMOOTHING) - unit  # the last is for unknown words
        scores = _tree_scores(batch.column(2), answers.filter(answers["logs"].is_valid()), groups)
        for first, last in row_slices(batch.column(2)):
            texts = batch.column(2)[first:last]
            hashes, sizes = word_hashes(texts)
            of = np.append(np.repeat(np.arange(len(texts)), sizes), np.arange(len(texts)))
            hashes = np.append(hashes, np.full(len(texts), END)).view(np.int64)
            place = np.searchsorted(keys, hashes)
            place[np.append(keys, 0)[place] != hashes] = len(keys)
            out.append(pa.record_batch({
                "id": batch.column(0)[first:last], "held_out": batch.column(1)[first:last],
                "n_tokens": sizes.astype(np.int64) + 1,
                "n_known": np.bincount(of[place < len(keys)], minlength=len(texts)).astype(np.int64),
                "base_score": np.bincount(of, logs[place], minlength=len(texts)),
                "score": scores[first:last], "n_bytes": np.diff(text_buffers(texts)[1]) + 1}))
        _give_back()
        return pa.Table.from_batches(out)

    slices.select("slice", "packed").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        score, f"id {docs.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, "
               "base_score double, score double, n_bytes bigint").write.parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        "base_score", "score", (-F.col("score") * F.lit(float(np.log2(10))) / F.col("n_bytes")).alias("bits_per_byte"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every text of ``documents``."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
