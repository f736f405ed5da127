"""Queries over a folder of tables: each runs one operator on its whole table and digests the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import toxicity
from quarry.llm.collocations import collocations
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.outlier_rules import judge_outliers, text_statistics
from quarry.llm.packing import pack_documents
from quarry.llm.phrase_dedup import cut_repeated_phrases
from quarry.llm.piece_sampling import sample_pieces
from quarry.llm.secret_ledger import RULES, secret_spans
from quarry.llm.simhash_groups import simhash_groups
from quarry.llm.token_ids import tokenizer_path
from quarry.llm.token_store import new_store_path, read_token_store, write_token_store
from quarry.llm.vector_search import nearest
from quarry.llm.whitening import whiten_embeddings
from quarry.sources.tables import read_table


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document before and after repeated lines go, and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans as text, and a digest of them."""
    found = secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["begins"], s["ends"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    return (found.withColumn("listed", listed).withColumn("kinds", kinds)
            .select("doc_id", *[F.expr(f"cast(size(filter(kinds, k -> k = '{r.kind}')) as long)").alias(f"n_{r.kind}") for r in RULES],
                    F.sha2("listed", 256).alias("base_sha256"), F.col("listed").alias("spans")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_severity(docs, read_table(spark, data_dir, "labels")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id",
                         F.col("offset").cast("long").alias("offset"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, whether plain rules fail it, and whether it is kept."""
    stats = text_statistics(read_table(spark, data_dir, "documents")).checkpoint()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judge_outliers(stats).groupBy("doc_id").agg(F.max("outlier").alias("outlier"), F.max("distance").alias("distance"))
    return (stats.join(judged, "doc_id", "left").withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.coalesce("outlier", F.lit(False))).alias("kept"), "distance", "lang", "source"))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to shard files, read them back, and digest them per document."""
    path = new_store_path(spark)
    write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_store(spark, path)


def phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document before and after phrases of earlier documents go, and the SHA-256 of what stays."""
    kept = cut_repeated_phrases(read_table(spark, data_dir, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation into subword pieces of every document, checked by decoding it."""
    return sample_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"), sharpness=1.0, seed=0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"), components=8)


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(read_table(spark, data_dir, "documents"), least=30, top=2000)
