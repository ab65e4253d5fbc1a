"""Quality rules: plain limits first, then robust outlier rejection per language and source.

Each text is described by a few counts.  Texts that are very short or repeat
themselves fail outright.  The others are judged by how far their transformed
statistics lie from the bulk of their own language and source: a minimum
covariance determinant estimate (concentration steps that keep refitting mean
and covariance on the most central share of documents) gives the centre and
spread, and documents beyond a Mahalanobis distance are rejected.

A NULL text has no words and fails.  NULL languages and sources count as
empty strings.  Repeated rows count as often as they occur; an empty table gives an empty
result.  Only ``text``, ``lang`` and ``source`` are read, and other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import SPACE_CHARS, let, text_or_empty, total, window_hashes, word_hashes
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED = 0.2
#: Share of each group that the estimate is fitted on.
CENTRAL = 0.75
STEPS = 4
#: Squared distance beyond which a document is rejected; a normal vector of three exceeds it once in 10^8.
MAX_DISTANCE = 40.0
#: Words of an average text added to every document, so that short texts are not judged by chance.
PRIOR_WORDS = 50
#: Least standard deviation of each statistic, for groups that hardly vary.
LEAST_SPREAD = (0.03, 0.03, 0.03)
_X = ("_x0", "_x1", "_x2")
_MEDIAN_CHI2 = 2.366  # of three degrees of freedom


def repeated_words(hashes: Column, width: int = 5) -> Column:
    """How many words lie in a run of ``width`` words that the text holds at least twice."""
    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"])
                                                | (F.get(s, k + 1)["h"] == x["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda p: total(F.transform(
            p, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - x, F.lit(width))).cast("bigint"))))

    return let(window_hashes(hashes, width), lambda runs: F.when(
        F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("bigint")).otherwise(covered(runs)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; existing columns of these names go."""
    text = text_or_empty(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACE_CHARS, "") != "")
    counted = docs.withColumn("_s", let(word_hashes(F.col("text")), lambda a: F.struct(
        F.size(a).cast("bigint").alias("n_words"), repeated_words(a).alias("n_repeat_words"))))
    return counted.withColumns({
        "n_words": F.col("_s.n_words"),
        "word_chars": F.length(F.translate(text, SPACE_CHARS, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": F.col("_s.n_repeat_words"),
    }).drop("_s")


def _vector() -> dict[str, Column]:
    """Three statistics on scales where ordinary texts spread evenly."""
    n = F.col("n_words") + PRIOR_WORDS
    chars = F.col("word_chars") + 5 * PRIOR_WORDS
    return {"_x0": F.log(chars / n), "_x1": F.sqrt(F.col("n_symbols") / chars), "_x2": F.sqrt(F.col("n_dup_lines") / n)}


def _distance() -> Column:
    """Squared Mahalanobis distance to the group's centre, by the inverse of its 3 x 3 covariance."""
    a, b, c, d, e, f = (F.col(k) for k in ("_v00", "_v01", "_v02", "_v11", "_v12", "_v22"))
    x, y, z = (F.col(v) - F.col(f"_m{i}") for i, v in enumerate(_X))
    det = a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d)
    return (x * x * (d * f - e * e) + y * y * (a * f - c * c) + z * z * (a * d - b * b)
            + 2 * (x * y * (c * e - b * f) + x * z * (b * e - c * d) + y * z * (b * c - a * e))) / det


def _fit(rows: DataFrame) -> DataFrame:
    """Mean and covariance per group, with the least spread added."""
    terms = [F.count(F.lit(1)).alias("_n")]
    for i, x in enumerate(_X):
        terms.append(F.avg(x).alias(f"_m{i}"))
        for j in range(i, 3):
            ridge = LEAST_SPREAD[i] ** 2 if i == j else 0.0
            terms.append((F.covar_pop(x, _X[j]) + F.lit(ridge)).alias(f"_v{i}{j}"))
    return rows.groupBy("_lang", "_source").agg(*terms).drop("_n")


def _start(rows: DataFrame) -> DataFrame:
    """Medians, with no correlation and a spread from the quartiles."""
    quartiles = rows.groupBy("_lang", "_source").agg(*[
        F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(f"_q{i}") for i, x in enumerate(_X)])
    spread = {f"_v{i}{i}": F.pow((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349, 2) + LEAST_SPREAD[i] ** 2
              for i in range(3)}
    return quartiles.select("_lang", "_source", *[F.col(f"_q{i}")[1].alias(f"_m{i}") for i in range(3)],
                            *[v.alias(k) for k, v in spread.items()],
                            *[F.lit(0.0).alias(k) for k in ("_v01", "_v02", "_v12")])


def robust_distances(rows: DataFrame, steps: int = STEPS, central: float = CENTRAL) -> DataFrame:
    """Adds ``_d2``, each row's squared distance from the bulk of its ``_lang`` and ``_source``."""
    keys = ["_lang", "_source"]
    fit = stored(_start(rows))
    for _ in range(steps):
        near = rows.join(fit, keys).withColumn("_d2", _distance())
        limit = near.groupBy(*keys).agg(F.percentile_approx("_d2", central).alias("_limit"))
        fit = stored(_fit(near.join(limit, keys).where(F.col("_d2") <= F.col("_limit")).select(*keys, *_X)))
    near = rows.join(fit, keys).withColumn("_d2", _distance())
    # The central share understates the spread; the median distance of each group puts it right.
    scale = near.groupBy(*keys).agg(F.greatest(F.percentile_approx("_d2", 0.5) / _MEDIAN_CHI2, F.lit(1.0)).alias("_s"))
    return near.join(scale, keys).withColumn("_d2", F.col("_d2") / F.col("_s"))


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The statistics of each document with ``base_failed`` and ``kept``; ``text`` is not returned."""
    share = F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    measured = stored(text_statistics(docs).drop("text").withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | share,
        "_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))}).withColumns(_vector()))
    passed = measured.where(~F.col("base_failed"))
    helpers = ["_lang", "_source", *_X]
    judged = robust_distances(passed).withColumn("kept", F.col("_d2") <= max_distance)
    failed = measured.where("base_failed").withColumn("kept", F.lit(False))
    columns = [c for c in measured.columns if c not in helpers] + ["kept"]
    return judged.select(columns).unionByName(failed.select(columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
