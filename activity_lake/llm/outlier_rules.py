"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document's statistics become a short vector. Per language and source, the
minimum-covariance-determinant estimate gives the centre and shape of the
three quarters of documents that lie closest together, so junk cannot hide
itself by stretching the scale it is measured on. Documents beyond a fixed
quantile of the Mahalanobis distance are rejected.

The estimate is found by concentration steps over the whole table. A step
measures all distances and sums counts and moments per group and distance
interval, so one shuffle of a bounded number of rows per group gives the next
centre and covariance, however many documents one source holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Vector parts with the least standard deviation that a group is taken to have.
PARTS = {"word_length": 0.06, "symbols": 0.05, "repeated_lines": 0.12, "repeated_words": 0.08}
CORE_SHARE = 0.75
STEPS_PER_OCTAVE = 16


def _occurrences(text: Column, chars: str) -> Column:
    """How often any of some ASCII characters occurs."""
    counts = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in chars]
    return sum(counts[1:], counts[0]).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words instead of the text."""
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(*others, text.alias("text"))
    rows = rows.select(
        *others, F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        (F.char_length("text") - _occurrences(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        _occurrences(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"))
    # Each three-word run is a number: its hash, with the last bits giving way to its place.
    rows = rows.withColumn("bits", F.ceil(F.log2(F.size("words") + 2)).cast("int"))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(F.bitwise_not(F.col("low"))).bitwiseOR(i.cast("long")))
    rows = rows.withColumn("low", low).select(
        *others, F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "low",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= 3, F.sort_array(runs)).otherwise(F.array().cast("array<bigint>")).alias("runs"))
    # Runs that occur again stand next to each other: they differ in the place only.
    again = F.filter("runs", lambda run, i: (
        (F.coalesce(F.get("runs", i + 1), F.bitwise_not(run)).bitwiseXOR(run) <= F.col("low"))
        & (F.coalesce(F.get("runs", i + 1), F.bitwise_not(run)).bitwiseXOR(run) >= 0))
        | ((i > 0) & (F.get("runs", F.greatest(i - 1, F.lit(0))).bitwiseXOR(run) <= F.col("low"))
           & (F.get("runs", F.greatest(i - 1, F.lit(0))).bitwiseXOR(run) >= 0)))
    stats = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    rows = rows.select(*others, *stats, "low", again.alias("again"))
    rows = rows.select(*others, *stats, F.sort_array(F.transform("again", lambda run: run.bitwiseAND(F.col("low")))).alias("places"))
    new_words = F.transform("places", lambda at, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("places", i + 1) - at, F.lit(3).cast("long"))))
    return rows.select(*others, *stats, F.aggregate(new_words, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"))


def _vector() -> list[Column]:
    """The statistics on scales where clean texts of any length vary alike."""
    share = lambda part, whole, prior: F.sqrt(F.col(part) / (F.col(whole) + prior))
    return [F.log((F.col("word_chars") + 200) / (F.col("n_words") + 40)), share("n_symbols", "word_chars", 100),
            share("n_dup_lines", "n_lines", 4), share("n_repeat_words", "n_words", 40)]


def _chi2_cdf(x: float, even: int) -> float:
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(even // 2))


def chi2_quantile(p: float, even: int) -> float:
    """Quantile of the chi-squared distribution for an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, even) < p else (low, middle)
    return low


def _factored(groups: DataFrame, names: list[str], scale: float) -> DataFrame:
    """Means m_i and Cholesky factors l_i_j of the groups' covariances, with floors on the diagonal."""
    out = groups
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            value = (F.col(f"s_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}")) * scale
            value = value + PARTS[a] ** 2 if i == j else value
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", value)
    return out.select("group", *[f"m_{i}" for i in range(len(names))],
                      *[f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of x_0, x_1, ... from a factored group."""
    z: list[Column] = []
    for i in range(p):
        left = F.col(f"x_{i}") - F.col(f"m_{i}")
        for j in range(i):
            left = left - F.col(f"l_{i}_{j}") * z[j]
        z.append(left / F.col(f"l_{i}_{i}"))
    return sum((v * v for v in z[1:]), z[0] * z[0])


def _grouped(rows: DataFrame, lang_col: str, source_col: str, least: int) -> DataFrame:
    """Rows with the `group` whose estimate they are measured against and the groups whose estimates they `feed`.

    A source of fewer than `least` documents is measured against all of its
    language, a language of fewer against all documents.
    """
    as_key = lambda **parts: F.to_json(F.struct(*[F.col(c).alias(k) for k, c in parts.items()]), {"ignoreNullFields": "false"})
    rows = rows.withColumn("key", as_key(lang=lang_col, source=source_col)).withColumn("language", as_key(lang=lang_col))
    sources = stored(rows.groupBy("key", "language").agg(F.count("*").alias("n")), "sources")
    languages = stored(sources.groupBy("language").agg(F.sum("n").alias("n_language"), F.min("n").alias("n_smallest")), "languages")
    everything, small = F.lit("{}"), F.col("n_language") < least
    any_small = not languages.where(small).isEmpty()
    own = F.when(F.col("n") >= least, F.col("key"))
    groups = sources.join(languages, "language").select(
        "key", F.coalesce(own, F.when(small, everything).otherwise(F.col("language"))).alias("group"),
        F.array_compact(F.array(own, F.when(~small & (F.col("n_smallest") < least), F.col("language")),
                                everything if any_small else F.lit(None))).alias("feeds"))
    return rows.join(stored(groups, "groups"), "key").drop("key", "language")


def robust_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   source_col: str = "source", confidence: float = 1 - 1e-7, steps: int = 4, least: int = 60) -> DataFrame:
    """One row per document: id, statistics, base_failed, distance and kept.

    base_failed: under 50 words, or over half of the words in repeated
    three-word runs. Other documents are rejected when their distance passes
    the `confidence` quantile. The estimates come from documents that pass the
    fixed limits. Sources with under `least` of them are measured against all
    documents of their language, and languages with under `least` against all
    documents. NULL and empty texts have no words and fail. NULL
    languages and sources are groups of their own. Repeated rows count each, and
    rows whose ids are NULL or repeat are judged each by its own text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    rows = text_statistics(rows)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(rows.select("*", F.monotonically_increasing_id().alias("row"), failed.alias("base_failed"), *[c.alias(f"x_{i}") for i, c in enumerate(_vector())]), "text-statistics")
    names, p = list(PARTS), len(PARTS)
    passed = stored(_grouped(rows.where("NOT base_failed").select("row", "lang", "source", *[f"x_{i}" for i in range(p)]),
                             "lang", "source", least), "grouped-statistics")
    # The first centre and scale: medians, and quartile ranges that fit a normal distribution.
    fed = passed.select(F.explode("feeds").alias("group"), *[f"x_{i}" for i in range(p)])
    quartiles = fed.groupBy("group").agg(*[
        F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i in range(p)])
    start = quartiles.select(
        "group", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(p)],
        *[(F.sqrt(((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 + PARTS[names[i]] ** 2) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
          for i in range(p) for j in range(i + 1)])
    shape = stored(start, "group-shapes")
    inner = chi2_quantile(CORE_SHARE, p)
    scale = CORE_SHARE / _chi2_cdf(inner, p + 2)
    for _ in range(steps):
        shape = stored(_factored(_core_moments(fed.join(shape, "group"), p), names, scale), "group-shapes")
    far = passed.join(shape, "group").select("row", _distance(p).alias("distance"))
    limit = chi2_quantile(confidence, p)
    outliers = stored(far.where(F.col("distance") > limit), "outliers")
    return rows.join(outliers, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("distance").alias("outlier_distance"), (~F.col("base_failed") & F.col("distance").isNull()).alias("kept"))


def _core_moments(measured: DataFrame, p: int) -> DataFrame:
    """Count, means and second moments of each group's closest CORE_SHARE of rows."""
    interval = F.floor(F.log2(_distance(p) + 1e-6) * STEPS_PER_OCTAVE).alias("interval")
    sums = [F.sum(f"x_{i}").alias(f"t_{i}") for i in range(p)]
    sums += [F.sum(F.col(f"x_{i}") * F.col(f"x_{j}")).alias(f"s_{i}_{j}") for i in range(p) for j in range(i + 1)]
    parts = measured.select("group", interval, *[f"x_{i}" for i in range(p)]).groupBy("group", "interval").agg(F.count("*").alias("n"), *sums)
    whole = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(whole.orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    core = parts.withColumn("before", before).withColumn("all", F.sum("n").over(whole)).where(F.col("before") < CORE_SHARE * F.col("all"))
    totals = core.groupBy("group").agg(*[F.sum(c).alias(c) for c in parts.columns if c not in ("group", "interval")])
    return totals.select("*", *[(F.col(f"t_{i}") / F.col("n")).alias(f"m_{i}") for i in range(p)])
