"""Jobs over a folder of corpus tables: documents, embeddings, pages and labels.

Each takes (spark, folder) and applies one operator to its whole table. Where
an operator returns texts, the job returns their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.llm import filter_orders, near_documents, near_vectors, packing, quality, repeated_bytes, repeated_passages, secrets, source_mixing, top_products, toxicity, warc
from triplens.llm.tables import written
from triplens.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier in the corpus."""
    out = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that occur in documents of smaller ids."""
    out = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one to keep."""
    return near_documents.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records, equal payloads once, and list the records read back."""
    at = run_dir(spark, "warc")
    archives = written(warc.write(table(spark, folder, "pages"), at), "archives")
    rows = warc.read(spark, at, archives).where("fault is null")
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return rows.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mixture that repeats none more than 1.5 times uses, how often and in what order."""
    return source_mixing.mix_sources(table(spark, folder, "documents")).select("doc_id", "source", "mix.epoch", "mix.block", "mix.place")


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where("embedding is not null").where(finite)
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("terms"))
    return top_products.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts and a digest of the fixed patterns' finds, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rows = secrets.scan(docs, secrets.trained(docs))
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return rows.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    scores = toxicity.trained(docs, table(spark, folder, "labels")).score(docs)
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of links by a cosine of 0.95 or more, and its component."""
    return near_vectors.near_duplicates(table(spark, folder, "embeddings"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order in which they can run, for each source."""
    return filter_orders.removed_by_order(filter_orders.failures(table(spark, folder, "documents"), table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    scores = quality.trained(docs, table(spark, folder, "labels")).score(docs)
    return scores.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
