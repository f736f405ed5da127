"""Quality rules for texts, with robust multivariate outliers per language and source.

Every text gets plain counts and a few transformed statistics. For each language and source, the
minimum covariance determinant finds the half or more of the documents whose statistics have the
tightest spread: starting from medians, each concentration step keeps the documents nearest to the
current centre and estimates centre and covariance anew. Documents far from the centre by
Mahalanobis distance are rejected. Each group's estimate is blended with that of its language, and the
language's with that of the whole corpus: the fewer documents there are, the less their own estimate
weighs. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root

WINDOW = 8
_GAPS = r"[\\x20\\x09-\\x0D]+"
# Statistics and the least standard deviation that each is judged by; without these floors,
# a group in which nearly all documents agree would reject the rest for tiny differences.
FEATURES = {
    "ln(1 + n_words)": 0.5,
    "word_chars / greatest(n_words, 1)": 0.5,
    "ln(1 + n_words / n_lines)": 0.5,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.05,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.1,
}
GROUP = ["lang", "source"]
ALL = "*"  # stands for all sources or languages; keys from the data are empty or begin with "="
SALTS = 64


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) -> their keys and counts over the whole text (null: empty).

    n_words, word_chars (code points in words), n_symbols, n_lines, n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words in eight-word windows that occur more than
    once in the text).
    """
    # Columns used inside a lambda are referred to twice, so the optimizer computes them once per row.
    return (docs.select("doc_id", *GROUP, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .withColumn("words", F.expr(f"filter(split(text, '{_GAPS}'), w -> w <> '')"))
            .withColumn("lines", F.expr("filter(split(text, '\\n'), l -> btrim(l, ' \\t\\n\\u000b\\u000c\\r') <> '')"))
            .select("doc_id", *GROUP, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    (F.char_length("text") - F.char_length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                    F.greatest(F.size("lines"), F.lit(1)).cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
            .withColumn("windows", F.expr(f"""if(size(hashes) < {WINDOW}, cast(array() as array<bigint>),
                transform(sequence(1, size(hashes) - {WINDOW - 1}), i -> xxhash64(slice(hashes, i, {WINDOW}))))"""))
            # Windows in order of hash, where equal ones are neighbours; only for texts that repeat any.
            .withColumn("ranked", F.expr("""if(size(array_distinct(windows)) = size(windows), null,
                sort_array(transform(windows, (h, i) -> struct(h as h, i as i))))"""))
            .withColumn("places", F.expr("""sort_array(filter(transform(ranked, (w, i) -> if(
                coalesce(w.h = get(ranked, i - 1).h, false) or coalesce(w.h = get(ranked, i + 1).h, false), w.i, null)), p -> p is not null))"""))
            .select("doc_id", *GROUP, F.size("hashes").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                    F.expr(f"""coalesce(aggregate(transform(places, (p, i) -> least({WINDOW}, coalesce(get(places, i + 1) - p, {WINDOW}))),
                        0L, (a, n) -> a + n), 0L)""").alias("n_repeat_words")))


def chi_square_quantile(share: float, freedom: int) -> float:
    """Wilson-Hilferty approximation of the chi-square quantile."""
    a = 2 / (9 * freedom)
    return freedom * (1 - a + NormalDist().inv_cdf(share) * a**0.5) ** 3


def _join_groups(rows: DataFrame, estimates: DataFrame, few: bool, keys: list[str] = GROUP) -> DataFrame:
    """Add its group's estimates to every row; a group with most of the rows stays spread over all tasks."""
    if few:
        return rows.join(F.broadcast(estimates), keys)
    salted = estimates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(salted, [*keys, "salt"]).drop("salt")


def _with_levels(rows: DataFrame) -> DataFrame:
    """Each document three times: in its language and source, in its language, and in the whole corpus."""
    levels = F.array(F.struct("lang", "source"), F.struct("lang", F.lit(ALL).alias("source")), F.struct(F.lit(ALL).alias("lang"), F.lit(ALL).alias("source")))
    return (rows.withColumn("level", F.explode(levels))
            .select("doc_id", "level.*", *[c for c in rows.columns if c not in ("doc_id", *GROUP)]))


def _blend(estimates: DataFrame, prior: int) -> DataFrame:
    """Estimates of all levels -> one per language and source, drawn towards those of the levels above.

    With ``prior`` documents, a level weighs as much as those above it. The weight grows with the square of
    the documents, since a few can be off together.
    """
    figures = [c for c in estimates.columns if c not in (*GROUP, "members")]

    def drawn(table: DataFrame, above) -> DataFrame:
        own = F.pow("members", F.lit(2)) / (F.pow("members", F.lit(2)) + prior**2)
        return table.select(*GROUP, "members", *[(own * F.col(c) + (1 - own) * above(c)).alias(c) for c in figures])

    corpus = estimates.where(F.col("lang") == ALL).first()
    if corpus is None:
        return estimates
    languages = drawn(estimates.where((F.col("lang") != ALL) & (F.col("source") == ALL)), lambda c: F.lit(corpus[c]))
    above = languages.select("lang", *[F.col(c).alias(f"above_{c}") for c in figures])
    return drawn(estimates.where(F.col("source") != ALL).join(above, "lang"), lambda c: F.col(f"above_{c}"))


def _distance(rows: DataFrame, fits: DataFrame, size: int, few: bool) -> DataFrame:
    """Squared Mahalanobis distance to the group's fit, by forward substitution with its Cholesky factor."""
    joined = _join_groups(rows, fits, few)
    for i in range(size):
        joined = joined.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}_{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0)))
                                   / F.col(f"l{i}_{i}"))
    return joined.select(*rows.columns, sum((F.col(f"z{i}") ** 2 for i in range(size)), F.lit(0.0)).alias("distance"))


def _cholesky(moments: DataFrame, floors: list[float]) -> DataFrame:
    """Means and covariances of each group -> means and the lower Cholesky factor of the covariance."""
    size = len(floors)
    for i in range(size):
        for j in range(i + 1):
            rest: Column = F.col(f"c{i}_{j}") - sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
            # The floor adds to the variance, which keeps the matrix positive definite.
            entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + F.lit(floors[i] ** 2)) if i == j else rest / F.col(f"l{j}_{j}")
            moments = moments.withColumn(f"l{i}_{j}", entry)
    return moments.select(*GROUP, *[f"m{i}" for i in range(size)], *[f"l{i}_{j}" for i in range(size) for j in range(i + 1)])


def judge_outliers(stats: DataFrame, subset: float = 0.75, steps: int = 4, confidence: float = 0.999999, prior: int = 50,
                   broadcast_groups: int = 100_000) -> DataFrame:
    """Add ``distance`` and ``outlier`` to a table with the columns of :func:`text_statistics`.

    ``subset`` is the share of a group that the estimate rests on, ``confidence`` the share of
    normally distributed documents that stays. With ``prior`` documents, a group's own estimate counts
    half, and its language's the rest; a language's is blended with the whole corpus's alike. Null
    languages and sources are groups of their own. The estimates, some twenty numbers a group, are broadcast while
    there are at most ``broadcast_groups`` groups.
    """
    shared_root(stats.sparkSession)
    floors, size = list(FEATURES.values()), len(FEATURES)
    keyed = stats.select("doc_id", *[F.concat(F.lit("="), c).alias(c) for c in GROUP], *[F.expr(x).alias(f"x{i}") for i, x in enumerate(FEATURES)])
    documents = keyed.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in GROUP], *[f"x{i}" for i in range(size)]).checkpoint()
    few = documents.select(*GROUP).distinct().count() <= broadcast_groups
    rows = _with_levels(documents)
    medians = rows.groupBy(*GROUP).agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(size)])
    spread = (_join_groups(rows, medians, few).groupBy(*GROUP, *[f"m{i}" for i in range(size)])
              .agg(*[(1.4826 * F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5)).alias(f"s{i}") for i in range(size)]))
    fits = spread.select(*GROUP, *[f"m{i}" for i in range(size)],
                         *[(F.sqrt(F.col(f"s{i}") ** 2 + floors[i] ** 2) if i == j else F.lit(0.0)).alias(f"l{i}_{j}")
                           for i in range(size) for j in range(i + 1)]).checkpoint()
    for _ in range(steps):
        near = _distance(rows, fits, size, few)
        reach = near.groupBy(*GROUP).agg(F.percentile_approx("distance", subset).alias("reach"))
        moments = (_join_groups(near, reach, few).where("distance <= reach").groupBy(*GROUP)
                   .agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(size)],
                        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i in range(size) for j in range(i + 1)])).checkpoint()
        fits = _cholesky(moments, floors).checkpoint()
    # The tight subset understates the spread: distances are scaled so that their median is as expected.
    middle = _distance(rows, fits, size, few).groupBy(*GROUP).agg(F.count("*").alias("members"), F.percentile_approx("distance", 0.5).alias("middle"))
    blended = _blend(moments.join(middle, GROUP), prior).checkpoint()
    scaled = F.col("distance") * F.least(F.lit(1.0), chi_square_quantile(0.5, size) / F.greatest("middle", F.lit(1e-9)))
    return (_join_groups(_distance(documents, _cholesky(blended, floors), size, few), blended.select(*GROUP, "middle"), few)
            .select("doc_id", scaled.alias("distance"), (scaled > chi_square_quantile(confidence, size)).alias("outlier")))
