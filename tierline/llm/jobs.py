"""The corpus operators applied to the tables ``documents``, ``labels`` and ``benchmark`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import decontamination, fingerprints, jaccard, neural_lm, packing, pages, pii, quality, repeats, rollups, tokens, toxicity
from tierline.llm.storage import stored
from tierline.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document, and further kinds in ``spans``."""
    found = pii.personal_data(table(spark, folder, "documents"), "doc_id")
    base = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    only = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(pii.span_list(only), 256).alias("base_sha256"),
        pii.span_list(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048."""
    pieces = packing.packed(table(spark, folder, "documents"), "doc_id", os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fold(key: str = "doc_id") -> F.Column:
    """A document's part of five, by the checksum of its id; ids that are null belong to part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5, F.lit(0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out for measuring."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(fold() != 0))
    return toxicity.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; four fifths of them train the model."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold() == 1)
    training = docs.where(~F.col("held_out"))
    counts = stored(neural_lm.word_counts(training), "word-counts")
    known = neural_lm.summarise(counts)
    network = neural_lm.train(training, known)
    return neural_lm.scored(docs, counts, known, network, ["doc_id", "held_out"]).withColumn(
        "train_tokens", F.lit(known.total).cast("long")
    )


def document_fingerprints(spark: SparkSession, folder: str, radius: int = fingerprints.RADIUS) -> DataFrame:
    """Fingerprints of every document and of the same text with its last quarter replaced.

    The replacement is the beginning of the document with the next larger id.
    ``n_near`` counts, for ids divisible by 100, the documents whose fingerprints
    differ in at most ``radius`` bits, the document itself included.  A null id
    counts as the smallest; of repeated ids the smallest text follows.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    docs = table(spark, folder, "documents").select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.length("text").cast("long")
    cut = F.shiftright(F.length("text"), 2)
    order = stored(fingerprints.following(docs.select("key")), "next-documents")
    wanted = docs.groupBy("key").agg(F.max(cut).alias("cut")).join(order, "key")
    heads = wanted.withColumnRenamed("key", "for").join(docs, F.col("next") == F.col("key"))
    heads = heads.groupBy(F.col("for").alias("key")).agg(F.min(F.substring("text", F.lit(1), F.col("cut"))).alias("head"))
    kept = F.substring("text", F.lit(1), F.length("text") - cut)
    edited = F.concat(kept, F.substring("head", F.lit(1), cut))
    both = docs.join(heads, "key").select("key", n_chars.alias("n_chars"), "text", edited.alias("edited"))
    versions = F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))))
    rows = both.select("key", "n_chars", F.xxhash64("text").alias("row"), F.sha2("edited", 256).alias("sha"), versions.alias("v"))
    found = stored(fingerprints.fingerprints(rows.select("key", "n_chars", "row", "sha", "v.is_edited", "v.text")), "fingerprints")

    half = lambda name, edited: F.max(F.when(F.col("is_edited") == edited, F.col(name)))
    per_doc = found.groupBy("key", "n_chars", "row", "sha").agg(
        half("high", False).alias("high"), half("low", False).alias("low"), half("high", True).alias("edited_high"), half("low", True).alias("edited_low")
    )
    originals = found.where(~F.col("is_edited"))
    nexts = originals.groupBy(F.col("key").alias("next")).agg(F.min(F.struct("high", "low")).alias("after"))
    copies = originals.groupBy(F.col("high").alias("near_high"), F.col("low").alias("near_low")).agg(F.count("*").alias("copies"))
    asked = originals.where(F.col("key") % 100 == 0)
    near = fingerprints.within_radius(asked, originals, radius).join(copies, ["near_high", "near_low"])
    near = near.groupBy("high", "low").agg(F.sum("copies").alias("n_near"))
    text = lambda *halves: F.concat(*[F.lpad(F.lower(F.hex(h)), 16, "0") for h in halves])
    like = lambda a, b: fingerprints.likeness(fingerprints.distance((F.col("high"), F.col("low")), (a, b)))
    return per_doc.join(order, "key").join(nexts, "next").join(near, ["high", "low"], "left").select(
        F.when(F.col("key") > -(1 << 63), F.col("key")).alias("doc_id"),
        "n_chars",
        F.col("sha").alias("edited_sha256"),
        text("high", "low").alias("fingerprint"),
        text("edited_high", "edited_low").alias("edited_fingerprint"),
        like(F.col("edited_high"), F.col("edited_low")).alias("near_edited"),
        like(F.col("after.high"), F.col("after.low")).alias("near_next"),
        F.when(F.col("key") % 100 == 0, F.col("n_near")).alias("n_near"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word runs."""
    return jaccard.similar_groups(table(spark, folder, "documents"), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that nearly repeat a benchmark item, and where."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from the first load of all documents."""
    docs = table(spark, folder, "documents").select("source", "lang", "text")
    counts = tokens.counted(docs, os.environ["TOKENIZER_DIR"]).withColumn("tokenizer", F.lit("byte_bpe_50k"))
    totals = rollups.TokenTotals(spark, work_path(spark, "token-totals"))
    totals.commit("first-load", rollups.inserts(counts))
    return totals.totals()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return quality.judged(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return repeats.without_repeats(table(spark, folder, "documents")).drop("kept")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts and comments around it."""
    found = pages.with_article(table(spark, folder, "pages"), pages.fit(pages.labelled_pages()))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
