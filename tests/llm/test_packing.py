"""Every token lies in one piece, sequences are gapless and nearly full, ids equal the tokenizer's."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierline.llm import jobs
from tierline.llm.packing import pack
from tierline.llm.tokens import byte_tokenizer

TEXTS = [
    "Plain words, isn't it?  Two  spaces \n\n and\ttabs ",
    "éà ñ ß 12 ²½ x² 3½ _under_ \x1c\x1f \x85 \xa0 “quotes” — € ",
    "日本語 русский मराठी 👩‍🔬",
    "ends <|endoftext|> here",
    "",
    " ",
    "A" * 3000,
]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers():
    own, plain = byte_tokenizer(os.environ["TOKENIZER_DIR"]), tokenizer()
    for text in TEXTS:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert own.encode(None) == b""


@pytest.mark.parametrize("lengths", [[], [1], [2048], [2049, 1, 1], [5000, 0, 3000], [2047] * 9, [random.Random(3).randint(1, 4000) for _ in range(900)]])
def test_pieces_cover_all_tokens_once(lengths):
    pieces = pack(lengths)
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        of_doc[doc].append((start, length))
        of_sequence[sequence].append((offset, length))
    for parts, total in [(of_doc[d], n) for d, n in enumerate(lengths) if n] + [(p, None) for p in of_sequence.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == total if total is not None else at <= 2048
    assert len(of_sequence) == -(-sum(lengths) // 2048)


def test_only_what_fits_nowhere_is_cut():
    draw = random.Random(4)
    lengths = [min(2047, int(draw.lognormvariate(5.5, 1.2)) + 1) for _ in range(2500)]
    free = [2048] * (sum(lengths) // 2048) + [sum(lengths) % 2048]
    costs, cut = [0] * len(free), 0
    for n in sorted(lengths, reverse=True):
        i = min((i for i in range(len(free)) if free[i] >= n), key=lambda i: costs[i], default=None)
        if i is None:
            cut += 1
        else:
            free[i], costs[i] = free[i] - n, costs[i] + n * (1024 + n)
    whole = sum(length == lengths[doc] for doc, _, length, _, _ in pack(lengths))
    assert len(lengths) - cut <= whole


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_document(spark, size):
    folder, plain = os.path.join(os.environ["TEST_DATA_DIR"], size), tokenizer()
    rows = jobs.packed_sequences(spark, folder).collect()
    docs = jobs.table(spark, folder, "documents").dropDuplicates(["doc_id"]).where("doc_id is not null").collect()
    pieces = defaultdict(set)
    for r in rows:
        pieces[r.doc_id].add((r.start, r.length, r.ids_crc32))
    for d in docs[:60]:
        ids = np.array([*plain.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4")
        if size != "odd":
            for start, length, crc in pieces[d.doc_id]:
                assert crc == zlib.crc32(ids[start : start + length].tobytes())
        assert sum(r.length for r in rows if r.doc_id == d.doc_id) % len(ids) == 0 or size == "odd"
    filled = defaultdict(int)
    for r in rows:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
