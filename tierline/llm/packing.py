"""Packing documents into training sequences of equal cost.

A document costs time in proportion to its tokens plus their square, as
attention does.  Descending documents go to the cheapest sequence that has room
for them.  Documents longer than a sequence first give full sequences; a rest
that fits nowhere is cut to fill what room is left, so that only the last
sequence of a group is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tokens import byte_tokenizer

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 1 << 20
#: Cost of a token in a document of n tokens: LINEAR + n.
LINEAR = 1024


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces of documents with ``lengths`` tokens: document, start, length, sequence, offset.

    Every token lies in one piece; sequences are numbered from 0 and are full but
    for one.  Documents of no tokens give no piece.
    """
    pieces, rests, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        pieces += [(doc, i * capacity, capacity, sequence + i, 0) for i in range(whole)]
        sequence += whole
        if length % capacity:
            rests.append((length % capacity, doc, whole * capacity))
    rests.sort(key=lambda r: (-r[0], r[1]))
    total = sum(r[0] for r in rests)
    # The last sequence gets only what the full ones leave over.
    rooms = np.array([capacity] * (total // capacity) + ([total % capacity] if total % capacity else []), np.int64)
    free, costs = rooms.copy(), np.zeros(len(rooms), np.int64)
    cut = []

    def put(doc: int, start: int, length: int, i: int) -> None:
        pieces.append((doc, start, length, sequence + i, int(rooms[i] - free[i])))
        free[i] -= length

    for length, doc, start in rests:
        i = int(np.where(free >= length, costs, np.iinfo(np.int64).max).argmin())
        if free[i] >= length:
            put(doc, start, length, i)
            costs[i] += LINEAR * length + length * length
        else:
            cut.append((length, doc, start))
    left = [int(i) for i in np.argsort(costs, kind="stable")[::-1] if free[i]]
    for length, doc, start in cut:
        while length:
            part = min(length, int(free[left[-1]]))
            put(doc, start, part, left[-1])
            start, length = start + part, length - part
            if not free[left[-1]]:
                left.pop()
    return pieces


def packed(docs: DataFrame, key: str, tokenizer_dir: str, text: str = "text", end_id: int = 1) -> DataFrame:
    """Pieces of all documents, each document's ids followed by ``end_id``.

    Returns ``key``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset``.  Documents are packed
    with others of their partition, in groups of bounded size, so no shuffle is
    needed and a lost task is simply run again.  Null counts as empty text: one
    piece that holds the end.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_dir)
        next_id = TaskContext.get().partitionId() << 36
        keys: list = []
        ids: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            pieces = pack([len(x) // 4 for x in ids])
            doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array([keys[d] for d in doc], key_type),
                    pa.array(start),
                    pa.array(length),
                    pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
                    pa.array([len(ids[d]) // 4 for d in doc], pa.int64()),
                    pa.array(sequence + next_id),
                    pa.array(offset),
                ],
                names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            next_id += int(sequence.max()) + 1
            return batch

        for batch in batches:
            key_type = batch.schema.field("key").type
            for name, value in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                keys.append(name)
                ids.append(tokenizer.encode(value.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= GROUP_TOKENS:
                    yield flush()
                    keys, ids, held = [], [], 0
        if ids:
            yield flush()

    schema = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
