"""Signed changes add up; a batch counts once; totals of a table equal a plain count."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tierline.llm import jobs
from tierline.llm.rollups import TokenTotals, deletes, inserts, revisions
from tierline.session import work_path

COUNTS = "source string, lang string, tokenizer string, n_tokens long"


def test_changes_and_repeated_commits(spark):
    frame = lambda *rows: spark.createDataFrame(rows, COUNTS)
    totals = TokenTotals(spark, work_path(spark, "totals-test"))
    read = lambda: {tuple(r) for r in totals.totals().collect()}
    assert read() == set()
    assert totals.commit("1", inserts(frame(("a", "en", "t1", 5), ("a", "en", "t1", 7), ("b", None, "t1", None))))
    assert not totals.commit("1", inserts(frame(("a", "en", "t1", 5))))
    assert read() == {("a", "en", "t1", 2, 12), ("b", None, "t1", 1, 0)}
    assert totals.commit("2", revisions(frame(("a", "en", "t1", 5)), frame(("a", "en", "t2", 6))))
    assert totals.commit("3", deletes(frame(("b", None, "t1", None))))
    assert totals.commit("4", inserts(spark.createDataFrame([], COUNTS)))
    assert read() == {("a", "en", "t1", 1, 7), ("a", "en", "t2", 1, 6)}


def test_unfinished_and_double_copies_are_ignored(spark):
    totals = TokenTotals(spark, work_path(spark, "totals-test"))
    totals.commit("1", inserts(spark.createDataFrame([("a", "en", "t", 5)], COUNTS)))
    copy = totals.totals().withColumns({})
    copy.write.parquet(f"{totals.root}/batch-1/zzz")
    copy.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{totals.root}/batch-2/unfinished")
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "t", 1, 5)]


def test_totals_of_a_table_equal_a_plain_count(spark, tmp_path):
    rows = [("a", "en", "Some plain words."), ("a", "en", "more"), ("a", None, "und noch  mehr"), (None, "en", None), (None, "en", ""), ("b", "de", "é 日本 " * 50)]
    source, lang, text = zip(*rows, strict=True)
    pq.write_table(pa.table({"source": source, "lang": lang, "text": text}), tmp_path / "documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, tokens = Counter(), Counter()
    for s, g, t in rows:
        documents[s, g] += 1
        tokens[s, g] += len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in jobs.token_totals(spark, str(tmp_path)).collect()}
    assert found == {group: (n, tokens[group]) for group, n in documents.items()}
