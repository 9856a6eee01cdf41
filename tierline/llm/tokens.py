"""Token ids of a byte-level BPE vocabulary, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts in which the standard library's classes agree with
# the ones above: Latin letters, digits, punctuation and common white space.
_LATIN_SPLIT = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_OTHER = re.compile("[^\x00-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧‰-⁞₠-₿]")
PIECES_KEPT = 300_000


class ByteTokenizer:
    """Encodes texts with the vocabulary ``byte_bpe_50k`` in ``folder``.

    The ranks give the ids of the tokenizer file beside them.  Words recur, so
    the ids of up to ``PIECES_KEPT`` pieces are kept and looked up.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).get_added_tokens_decoder()
        self._special = {token.content: i for i, token in special.items()}
        self._encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self._special)
        encode, kept = self._encoding.encode_ordinary, PIECES_KEPT

        class Pieces(dict):
            def __missing__(self, piece: str) -> bytes:
                ids = np.array(encode(piece), "<u4").tobytes()
                if len(self) < kept:
                    self[piece] = ids
                return ids

        self._pieces = Pieces()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; null counts as empty."""
        if not text:
            return b""
        if _OTHER.search(text) or any(token in text for token in self._special):
            return np.array(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return b"".join(map(self._pieces.__getitem__, _LATIN_SPLIT.findall(text)))


@lru_cache(maxsize=2)
def byte_tokenizer(folder: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return ByteTokenizer(folder)


def counted(docs: DataFrame, tokenizer_dir: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``docs`` with ``text`` replaced by its number of tokens; null counts as empty text."""
    rest = [c for c in docs.columns if c not in (text, count)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_dir)
        for batch in batches:
            lengths = [len(tokenizer.encode(value.as_py())) // 4 for value in batch[text]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in rest], pa.array(lengths, pa.int64())], names=[*rest, count])

    return docs.select(*rest, text).mapInArrow(run, StructType([docs.schema[c] for c in rest]).add(count, LongType()))
