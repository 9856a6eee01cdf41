"""Long byte strings that occur more than once in a corpus, found exactly and removed.

Every string of ``LENGTH`` bytes names an anchor, the ``ANCHOR`` bytes in it with
the lowest hash, so equal strings name equal anchors wherever they stand.
Neighbouring strings mostly share an anchor and form a region.  Only anchors that
occur again matter.  A region that occurs again as a whole is repeated; of the
others the strings around the anchor are counted by their hashes, so that an
anchor with many surroundings spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.hashing import mix, text_chunks, window_hashes
from tierline.llm.storage import stored

LENGTH = 200
ANCHOR = 64


def regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """First position, number of strings, anchor hash and content hash of each region."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    hashes = window_hashes(data, ANCHOR)
    bits = np.uint64(max(24, len(data).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    # The low bits name the place, so the lowest value tells where the anchor is.
    lowest, width = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1
    while width < LENGTH - ANCHOR + 1:
        step = min(width, LENGTH - ANCHOR + 1 - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    left = np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)] - np.arange(len(lowest))
    anchor = np.where(left >= LENGTH, (lowest & low).astype(np.int64), -1)
    begins = np.flatnonzero(np.diff(anchor, prepend=-1))
    ends = np.append(begins[1:], len(anchor)) - 1
    real = anchor[begins] >= 0
    begins, ends = begins[real], ends[real]
    whole = window_hashes(data, LENGTH)
    content = mix(whole[begins] * np.uint64(3) + whole[ends] * np.uint64(5) + (ends - begins).astype(np.uint64))
    return begins, ends - begins + 1, hashes[anchor[begins]], content


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        for row, data, offsets in text_chunks(batch["text"]):
            begins, counts, anchors, contents = regions(data, offsets)
            text = np.searchsorted(offsets, begins, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[row + text]),
                    pa.array((begins - offsets[text]).astype(np.int32)),
                    pa.array(counts.astype(np.int32)),
                    pa.array(anchors.view(np.int64)),
                    pa.array(contents.view(np.int64)),
                ],
                names=["id", "start", "strings", "anchor", "content"],
            )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and the position of every string in the given surroundings."""
    for batch in batches:
        ids, starts = batch["id"].to_numpy(), batch["start"].to_numpy()
        for row, data, offsets in text_chunks(batch["bytes"]):
            whole = window_hashes(data, LENGTH)
            counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            owner = np.repeat(np.arange(row, row + len(counts)), counts)
            hashes = whole[np.repeat(offsets[:-1], counts) + place]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids[owner]), pa.array((starts[owner] + place).astype(np.int32))],
                names=["hash", "id", "start"],
            )


def repeated_strings(texts: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``strings``: from ``start`` on, so many strings of ``LENGTH`` bytes occur elsewhere too.

    ``texts`` has ``id``, equal for equal texts only, and ``text``.
    """
    found = stored(texts.mapInArrow(_regions, "id long, start int, strings int, anchor long, content long"), "regions")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
    # Joins with stored tables can split a frequent key over tasks; joins with a grouping cannot.
    anchors = stored(anchors.where("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchors")
    again = stored(found.join(anchors, "anchor"), "repeated-anchors")
    mixed = again.where("mixed")
    one = F.min(F.struct("id", "start", "strings")).alias("one")
    kinds = stored(mixed.groupBy("anchor", "content").agg(F.count("*").alias("times"), one), "anchor-surroundings")
    whole = again.where("not mixed").select("id", "start", "strings").distinct()
    repeated = kinds.where("times > 1").select("anchor", "content")
    whole = whole.union(mixed.join(repeated, ["anchor", "content"]).select("id", "start", "strings").distinct())

    open_anchors = stored(kinds.where("times = 1").select("anchor").distinct(), "open-anchors")
    wanted = kinds.join(open_anchors, "anchor").select("one.*")
    cut = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("strings") + (LENGTH - 1))
    around = stored(wanted.join(texts.dropDuplicates(["id"]), "id").select("id", "start", cut.alias("bytes")), "surroundings")
    strings = around.mapInArrow(_strings, "hash long, id long, start int")
    shared = stored(strings.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash"), "shared-strings")
    return whole.union(strings.join(shared, "hash", "left_semi").select("id", "start", F.lit(1).alias("strings")))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        starts, strings = batch["starts"], batch["strings"]
        for text, at, n in zip(batch["text"], starts, strings, strict=True):
            data = (text.as_py() or "").encode()
            if not at.is_valid or not len(at):
                out.append((len(data), 0, 0, hashlib.sha256(data).hexdigest(), data.decode()))
                continue
            begin = at.values.to_numpy()
            change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + n.values.to_numpy() + LENGTH - 1, minlength=len(data) + 1)
            covered = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
            spans = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
            out.append((len(data), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
        columns = [pa.array(c) for c in zip(*out, strict=True)] if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())]
        yield pa.RecordBatch.from_arrays([batch["key"], *columns], names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``key`` and what is left of its text.

    Each byte goes that a string of ``LENGTH`` bytes covers which also starts
    anywhere else, in the same text or another one.  Returns ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` of the bytes
    left and ``kept``, those bytes as text; a character cut in two shows as a
    replacement mark.  Null counts as empty text.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("id", F.xxhash64("text"))
    found = stored(repeated_strings(rows.select("id", "text")), "repeated-strings")
    lists = found.groupBy("id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    lists = lists.select("id", F.col("runs.start").alias("starts"), F.col("runs.strings").alias("strings"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    joined = rows.join(lists, "id", "left").select("key", "text", "starts", "strings")
    return joined.mapInArrow(_removed, schema).withColumnRenamed("key", key)
