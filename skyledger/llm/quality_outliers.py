"""Quality rules that learn what is usual: robust multivariate outliers per language and
source.

Every document gets a vector of transformed text statistics. For each language and source,
a minimum-covariance-determinant estimate gives the centre and the covariance of the usual
vectors: start from medians and absolute deviations, then repeatedly re-estimate both from
the ``CORE`` share of documents that lie nearest, which never raises the determinant.
Documents whose Mahalanobis distance is beyond ``CUTOFF`` are rejected. Small sources lean
on the estimate for their whole language.

All work is SQL aggregation over one narrow table of statistics; a source that holds most
documents is summed in every task before it is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.llm.text import let, read_table, row_id, words
from skyledger.sources.scratch import written

#: The vector's entries, each with the smallest spread that counts as one deviation. Shares
#: are of characters, words or lines; the square root evens out the spread of small shares.
SPREAD = {
    "word_length": 0.08,    # log of characters per word
    "symbol_share": 0.05,   # square root
    "capital_share": 0.08,  # square root
    "repeat_share": 0.06,
    "line_repeat_share": 0.15,
}
NAMES = list(SPREAD)
CORE = 0.75          # share of documents behind each estimate
STEPS = 4            # re-estimates after the start
LANGUAGE_DOCS = 50   # documents that the language's estimate counts for in each source
CUTOFF = 30.0        # squared distance; a normal vector exceeds it once in 70,000 times
WINDOW = 8           # words of a repeated passage
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30


def _chi2_cdf(x: float, df: int) -> float:
    """P(chi-squared with ``df`` degrees <= x), by the series of the incomplete gamma."""
    a, z = df / 2, x / 2
    term = total = 1 / a
    for k in range(1, 500):
        term *= z / (a + k)
        total += term
    return total * math.exp(-z + a * math.log(z) - math.lgamma(a))


def _core_scale(dims: int, core: float) -> float:
    """What the covariance of the nearest ``core`` share must be multiplied by to estimate
    that of all, for normal vectors."""
    low, high = 1e-6, 200.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_cdf(mid, dims) < core else (low, mid)
    return core / _chi2_cdf(low, dims + 2)


def _repeat_words(ws: Column) -> Column:
    """Words that lie in a ``WINDOW``-word passage found twice or more, first one included."""
    def covered(hashes: Column) -> Column:
        # Sorting (hash, position) puts equal windows side by side, in one pass.
        def marked(at: Column) -> Column:
            same = F.filter(at, lambda x, i: (
                (x["h"] == F.get(at, i - 1)["h"]) | (x["h"] == F.get(at, i + 1)["h"])))
            return let(F.sort_array(F.transform(same, lambda x: x["i"])), lambda pos: F.aggregate(
                F.transform(pos, lambda p, i: F.least(
                    F.lit(WINDOW), F.coalesce(F.get(pos, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0).cast("long"), lambda a, b: a + b))
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
                .otherwise(let(F.sort_array(pairs), marked)))

    # A window at each word; those that would run past the end are left out.
    windows = lambda h: F.transform(F.slice(h, 1, F.size(h) - (WINDOW - 1)), lambda x, i: F.xxhash64(
        x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
    return F.when(F.size(ws) <= WINDOW, F.lit(0).cast("long")).otherwise(
        let(let(F.transform(ws, lambda w: F.xxhash64(w)), windows), covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``stats``: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_capitals``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``. A NULL text has none. An
    input column of that name gives way."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.regexp_replace(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda c: c.cast("long")
    of_words = let(words(text), lambda ws: F.struct(
        count(F.size(ws)).alias("n_words"),
        count(F.length(F.array_join(ws, ""))).alias("word_chars"),
        count(_repeat_words(ws)).alias("n_repeat_words")))
    of_lines = let(lines, lambda ls: F.struct(
        count(F.size(ls)).alias("n_lines"),
        count(F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines")))
    parts = docs.drop("stats").select("*", F.struct(of_words.alias("w"), of_lines.alias("l"), count(
        without(r"[#*$%&|<>]")).alias("n_symbols"), count(
        without(r"\p{Lu}")).alias("n_capitals")).alias("stats"))
    return parts.withColumn("stats", F.struct("stats.w.*", "stats.l.*", "stats.n_symbols",
                                              "stats.n_capitals"))


def _vector() -> list[Column]:
    s = lambda name: F.col(f"stats.{name}").cast("double")
    chars, count = F.greatest(s("word_chars"), F.lit(1.0)), F.greatest(s("n_words"), F.lit(1.0))
    return [F.log(chars / count), F.sqrt(s("n_symbols") / chars), F.sqrt(s("n_capitals") / chars),
            s("n_repeat_words") / count, s("n_dup_lines") / F.greatest(s("n_lines"), F.lit(1.0))]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``, by forward substitution in the
    covariance's Cholesky factor ``root`` (rows of its lower triangle, one after another)."""
    z: list[Column] = []
    for i in range(len(NAMES)):
        row = i * (i + 1) // 2
        rest = reduce(lambda a, j: a - F.col("root")[row + j] * z[j], range(i),
                      F.col("x")[i] - F.col("centre")[i])
        z.append(rest / F.col("root")[row + i])
    return reduce(lambda a, b: a + b, [v * v for v in z])


def _root(cov: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``root`` of the covariance in columns ``c_i_j``."""
    dims = range(len(NAMES))
    for i in dims:
        for j in range(i + 1):
            left = reduce(lambda a, k: a - F.col(f"r_{i}_{k}") * F.col(f"r_{j}_{k}"), range(j),
                          F.col(f"c_{i}_{j}"))
            cov = cov.withColumn(f"r_{i}_{j}", F.sqrt(F.greatest(left, F.lit(1e-12))) if i == j
                                 else left / F.col(f"r_{j}_{j}"))
    return cov.withColumn("root", F.array(*[f"r_{i}_{j}" for i in dims for j in range(i + 1)]))


def _same_group(a: DataFrame, b: DataFrame) -> Column:
    return a["lang"].eqNullSafe(b["lang"]) & a["part"].eqNullSafe(b["part"])


def _near(points: DataFrame, params: DataFrame) -> DataFrame:
    p = params.select(F.col("lang").alias("lang"), F.col("part").alias("part"), "centre", "root")
    joined = points.join(p, _same_group(points, p)).drop(p["lang"]).drop(p["part"])
    return joined.withColumn("d", _distance())


def robust_estimates(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of ``x`` (array of the entries in ``NAMES``)
    for each ``lang`` and ``part``: columns ``n``, ``centre``, and covariances ``c_i_j``."""
    dims, group = range(len(NAMES)), ["lang", "part"]
    floors = [SPREAD[n] for n in NAMES]
    middle = [F.percentile_approx(F.col("x")[i], 0.5) for i in dims]
    centres = written(points.groupBy(*group).agg(F.array(*middle).alias("centre")), "medians")
    off = points.join(centres, _same_group(points, centres)).drop(centres["lang"]).drop(
        centres["part"])
    spreads = [F.percentile_approx(F.abs(F.col("x")[i] - F.col("centre")[i]), 0.5) for i in dims]
    start = off.groupBy(*group, "centre").agg(*[v.alias(f"s_{i}") for i, v in enumerate(spreads)])
    root = [F.lit(0.0) if i != j else F.sqrt(F.pow(1.4826 * F.col(f"s_{i}"), 2) + floors[i] ** 2)
            for i in dims for j in range(i + 1)]
    params = written(start.select(*group, "centre", F.array(*root).alias("root")), "start")
    scale = _core_scale(len(NAMES), CORE)
    for step in range(STEPS):
        near = _near(points, params)
        edge = near.groupBy(*group).agg(F.percentile_approx("d", CORE, 10_000).alias("edge"))
        core = near.join(edge, _same_group(near, edge) & (near["d"] <= edge["edge"])).drop(
            edge["lang"]).drop(edge["part"])
        x = lambda i: F.col("x")[i]
        cov = core.groupBy(*group).agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.avg(x(i)) for i in dims]).alias("centre"),
            *[(F.covar_pop(x(i), x(j)) * scale + (floors[i] ** 2 if i == j else 0.0))
              .alias(f"c_{i}_{j}") for i in dims for j in range(i + 1)])
        params = written(_root(cov).select(
            *group, "n", "centre", "root", *[f"c_{i}_{j}" for i in dims for j in range(i + 1)]),
            f"estimate-{step}")
    return params


def judge(stats: DataFrame) -> DataFrame:
    """Rows of ``lang``, ``source`` and ``stats`` (see :func:`text_statistics`), with a struct
    ``verdict``: ``base_failed`` (fewer than 20 words, or over 30% of them in repeated
    passages), ``distance`` (squared Mahalanobis distance) and ``kept``.

    Rows that fail the base rule take no part in the estimates and are never kept. NULL
    languages and sources are groups like others. Give it a stored table: it is read for
    every re-estimate.
    """
    s = F.col("stats")
    failed = (s["n_words"] < MIN_WORDS) | (
        100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    own = F.struct(F.lit(0).alias("level"), F.col("source").alias("source"))
    whole = F.struct(F.lit(1).alias("level"), F.lit(None).cast("string").alias("source"))
    found = robust_estimates(stats.where(~failed).select(
        "lang", F.explode(F.array(own, whole)).alias("part"), F.array(*_vector()).alias("x")))

    dims = range(len(NAMES))
    pairs = [f"c_{i}_{j}" for i in dims for j in range(i + 1)]
    language = found.where("part.level = 1").select(
        F.col("lang").alias("l_lang"), F.col("centre").alias("l_centre"),
        *[F.col(c).alias(f"l_{c}") for c in pairs])
    source = found.where("part.level = 0")
    own_share = F.col("n") / (F.col("n") + LANGUAGE_DOCS)
    mixed = source.join(language, F.col("lang").eqNullSafe(F.col("l_lang"))).select(
        F.col("lang").alias("g_lang"), F.col("part.source").alias("g_source"),
        F.zip_with("centre", "l_centre", lambda a, b: a * own_share + b * (1 - own_share))
        .alias("centre"),
        *[(F.col(c) * own_share + F.col(f"l_{c}") * (1 - own_share)).alias(c) for c in pairs])
    groups = written(_root(mixed).select("g_lang", "g_source", "centre", "root"), "groups")
    out = (stats.select(F.struct("*").alias("row"), "lang", "source", failed.alias("failed"),
                        F.array(*_vector()).alias("x"))
           .join(groups, F.col("lang").eqNullSafe(F.col("g_lang"))
                 & F.col("source").eqNullSafe(F.col("g_source")), "left"))
    distance = F.when(~F.col("failed"), _distance())
    return out.select("row.*", F.struct(
        F.col("failed").alias("base_failed"), distance.alias("distance"),
        (~F.col("failed") & F.coalesce(distance <= CUTOFF, F.lit(False))).alias("kept"))
        .alias("verdict"))


def keep_usual(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns (``text``, ``lang`` and
    ``source`` are used). Rows that agree in every column are judged alike."""
    stats = written(text_statistics(docs.select("text", "lang", "source", row_id(docs).alias("id")))
                    .drop("text"), "statistics")
    kept = judge(stats).where("verdict.kept").select("id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       row_id(docs).alias("id"))
    return rows.join(kept, "id", "left_semi").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text statistics, whether it fails the base rule, and whether it is
    kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(written(text_statistics(docs).drop("text"), "statistics")).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", "verdict.base_failed", "verdict.kept", "verdict.distance")
