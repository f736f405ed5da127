"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``, works on all documents
that its predecessor kept, and returns a DataFrame; all but the last return the columns of the
documents they got. ``run`` writes each stage's result as a Parquet table in the shared folder and
hands the written table to the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.packing import pack_documents
from quarry.llm.secret_ledger import redact_secrets
from quarry.llm.simhash_groups import drop_near_duplicates
from quarry.llm.token_ids import tokenizer_path
from quarry.llm.toxicity import drop_toxic, fit_severity
from quarry.session import shared_root
from quarry.sources.tables import read_table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Only ``columns``, with n_chars, where there is one, counting the text as it is now."""
    return docs.select(*[F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in columns])


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, finds toxic go."""
    return drop_toxic(docs, fit_severity(docs, read_table(spark, data_dir, "labels")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines of 40 and more characters that five or more documents share stay in one of them."""
    return _with_length(drop_repeated_lines(docs, min_docs=5, min_chars=40, with_counts=False), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets in the texts are replaced by a mask; all documents stay."""
    return _with_length(redact_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=1024, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``; returns the packed sequences' pieces with their token ids."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
