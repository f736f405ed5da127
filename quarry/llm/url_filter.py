"""URL filters: fixed rules first, then a logistic regression on hashed character n-grams.

The model is fitted on a small table of labelled URLs. Judging a URL needs nothing but the URL, so a
crawl of any size is judged where it lies, without a shuffle. Everything runs as DataFrame
expressions and Spark's own feature and model stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host and its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` (without query and fragment) of column ``url``.

    Both are empty if the URL is null or has no ``://``.
    """
    rest = F.coalesce(F.get(F.split(F.col("url").cast("string"), "://", 2), 1), F.lit(""))
    return pages.select("*", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
                        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def matching_rule(rules: Sequence[UrlRule], field: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits ``host`` and ``path``, null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def _ngrams(part: str) -> Column:
    """All n-grams of the characters in array column ``part``, marked with its name."""
    return F.expr(f"""flatten(transform(array({', '.join(map(str, NGRAMS))}), n -> if(size({part}) < n, cast(array() as array<string>),
        transform(sequence(1, size({part}) - n + 1), i -> '{part}:' || array_join(slice({part}, i, n), '')))))""")


def _with_features(urls: DataFrame) -> DataFrame:
    # A host begins and ends with a dot, so that n-grams tell its first and last letters from others.
    characters = urls.select("*", F.split(F.concat(F.lit("."), "host", F.lit(".")), "").alias("_host"), F.split("path", "").alias("_path"))
    listed = characters.withColumn("_ngrams", F.concat(_ngrams("_host"), _ngrams("_path"))).drop("_host", "_path")
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_ngrams", outputCol="_features").transform(listed).drop("_ngrams")


def fit_url_model(labelled: DataFrame, penalty: float = 0.01) -> LogisticRegressionModel | None:
    """Fit the model on ``labelled`` (url, blocked: 0 or 1); more columns are ignored.

    The table is meant to be small, as people label it: it is read into one partition, which also
    makes the fit repeatable. Rows without a label or host are left out. Without rows of both kinds
    there is nothing to learn, and the result is None.
    """
    rows = with_url_parts(labelled.select("url", F.col("blocked").cast("double").alias("blocked"))).where("blocked is not null and host <> ''")
    if rows.select("blocked").distinct().count() < 2:
        return None
    train = _with_features(rows.orderBy("host", "path", "blocked").coalesce(1))
    # A fitted model carries a summary that holds on to the session; a stored one can be sent to any task.
    path = f"{shared_root(labelled.sparkSession)}/url-model-{uuid.uuid4().hex}"
    LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=penalty).fit(train).save(path)
    return LogisticRegressionModel.load(path)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel | None, rules: Sequence[UrlRule] = (), threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url; more columns are ignored).

    Returns page_id, host, path, rule (the one that decided, or null), verdict (allow or block) and
    score, the model's probability that the URL should be blocked. Where no rule fits, URLs with a
    score above ``threshold`` are blocked. URLs without a host (null ones too) have no score and are
    allowed unless a rule says otherwise, as are all URLs if ``model`` is None. Repeated rows and
    null ids each keep a row.
    """
    parts = with_url_parts(pages.select("page_id", "url"))
    if model is None:
        scored = parts.withColumn("score", F.lit(None).cast("double"))
    else:
        model = model.copy().setFeaturesCol("_features").setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
        scored = (model.transform(_with_features(parts))
                  .withColumn("score", F.when(F.col("host") != "", F.get(vector_to_array("_probability"), F.lit(1)))))
    blocked = F.coalesce(F.col("score") > threshold, F.lit(False))
    return scored.select("page_id", "host", "path", matching_rule(rules, "name").alias("rule"),
                         F.coalesce(matching_rule(rules, "verdict"), F.when(blocked, "block").otherwise("allow")).alias("verdict"), "score")
