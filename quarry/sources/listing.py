"""Object listings of a lake: from a listing table or from the file system itself."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

LISTING_COLUMNS = ["bucket", "key", "size", "last_modified", "etag"]


def list_files(spark: SparkSession, root: str, bucket: str = "lake") -> DataFrame:
    """Every file below ``root`` as listing rows (bucket, key, size, last_modified, etag).

    The binary-file source lists files on the executors' file system client; only the
    path, length and time are selected, so no file content is read. ``key`` is the
    path relative to ``root``. A missing root gives an empty listing.
    """
    root = root.rstrip("/")
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(root).select("path", "length", "modificationTime"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "bucket string, key string, size bigint, "
                                             "last_modified timestamp_ntz, etag string")
        raise
    # Listed paths carry a URI scheme the root may lack, so the root is located by its
    # scheme-less form and the key starts right after it.
    bare = root.split(":", 1)[1] if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", root) else root
    if root.startswith("file:"):
        bare = "/" + bare.lstrip("/")
    start = F.instr(F.col("path"), bare) + F.lit(len(bare) + 1)
    return files.select(
        F.lit(bucket).alias("bucket"),
        F.col("path").substr(start, F.lit(1 << 30)).alias("key"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
        F.lit(None).cast("string").alias("etag"),
    )
