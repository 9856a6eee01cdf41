"""Token totals kept up to date by signed changes.

Each change adds or takes away a document's tokens: an insert adds, a delete
subtracts, a new count does both.  A batch is reduced to one signed row per
source, language and tokenizer version before it is stored, and the totals are
the sums over all batches, so no document is read twice.

A batch counts once, however often it is committed: of several complete copies
only one is read, and copies that a lost job left unfinished are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "tokenizer")
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add documents; ``counts`` has the grouping columns and ``n_tokens``."""
    return counts.select(*GROUP, F.lit(1).alias("sign"), "n_tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take documents away again, with the values they were added with."""
    return counts.select(*GROUP, F.lit(-1).alias("sign"), "n_tokens")


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the old values of documents by new ones."""
    return deletes(old).unionAll(inserts(new))


class TokenTotals:
    """Totals stored as one folder per batch below ``root``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """The first complete copy of each batch by name."""
        jvm = self.spark.sparkContext._jvm
        top = jvm.org.apache.hadoop.fs.Path(self.root)
        files = top.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(top):
            return {}
        found: dict[str, str] = {}
        for batch in files.listStatus(top):
            for copy in sorted(str(c.getPath()) for c in files.listStatus(batch.getPath())):
                if files.exists(jvm.org.apache.hadoop.fs.Path(f"{copy}/_SUCCESS")):
                    found.setdefault(batch.getPath().getName(), copy)
        return found

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Store a batch of changes; False if it was stored before, which changes nothing."""
        name = f"batch-{batch_id}"
        if name in self._committed():
            return False
        signed = lambda c: F.sum(F.col("sign") * c).cast("long")
        rows = changes.groupBy(*GROUP).agg(signed(F.lit(1)).alias("documents"), signed(F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
        rows.write.parquet(f"{self.root}/{name}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; groups left without documents are gone."""
        paths = sorted(self._committed().values())
        rows = self.spark.read.schema(_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], _SCHEMA)
        return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
