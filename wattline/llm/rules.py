"""Quality rules: fixed limits, then outliers among texts of the same language and source.

Four shares describe the form of a text. For each language and source, the
minimum-covariance-determinant method finds the mean and covariance of the
central three quarters of its texts, so junk doesn't move them. Texts that lie
too far from there, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.once import evaluate_once
from wattline.sources.tables import read_table

SHARES = ["word_length", "symbols", "dup_lines", "repeats"]
#: Added to each variance, in the units of the transformed shares: differences this small are never odd.
FLOOR = [0.15 ** 2, 0.1 ** 2, 0.15 ** 2, 0.1 ** 2]
CENTRAL = 0.75
#: The central three quarters of normal data in four dimensions vary this much less than all of it.
CONSISTENT = 1.486
STEPS = 3
#: Squared distance that one clean text in a million exceeds (chi-squared, 4 degrees of freedom).
LIMIT = 33.4
#: Smaller groups use the statistics of their language, and small languages those of all texts.
LEAST_GROUP = 200
RUN = 5


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts that the rules look at."""
    split = evaluate_once(documents.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")),
                          {"words": F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), "")})
    runs = F.when(F.size("words") >= RUN, F.transform(F.sequence(F.lit(0), F.size("words") - RUN), lambda k: F.xxhash64(
        *(F.get("words", k + step) for step in range(RUN))))).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    told = evaluate_once(split, {"runs": runs, "lines": lines, "joined": F.length(F.array_join("words", ""))})
    pairs = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
        F.transform("runs", lambda run, place: F.struct(run.alias("run"), place.alias("place")))))
    told = evaluate_once(told, {"pairs": pairs})
    again = F.filter(F.transform("pairs", lambda pair, k: F.when(
        (pair["run"] == F.get("pairs", k - 1)["run"]) | (pair["run"] == F.get("pairs", k + 1)["run"]), pair["place"])), lambda place: place.isNotNull())
    told = evaluate_once(told, {"places": F.sort_array(again)})
    covered = F.aggregate(F.transform("places", lambda place, k: F.least(F.lit(RUN), F.coalesce(F.get("places", k + 1) - place, F.lit(RUN)))),
                          F.lit(0), lambda total, size: total + size)
    return told.select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), F.col("joined").cast("long").alias("word_chars"),
                       (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.size("lines").alias("n_lines"),
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _distance(mean: list[Column], covariance: list[list[Column]]) -> tuple[dict[str, Column], Column]:
    """Cholesky factor of a covariance, as named columns, and the squared distance that uses them."""
    size, factor = len(SHARES), {}
    for i in range(size):
        for j in range(i + 1):
            rest = covariance[i][j] - sum((F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)), F.lit(0.0))
            factor[f"f{i}{j}"] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"f{j}{j}")
    solved: list[Column] = []
    for i in range(size):
        solved.append((F.col(SHARES[i]) - mean[i] - sum((F.col(f"f{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))) / F.col(f"f{i}{i}"))
    return factor, sum((part * part for part in solved), F.lit(0.0))


def robust_distances(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``distance`` to ``rows(group, *SHARES)``: squared, from the centre of the group that each row names.

    ``members(group, *SHARES)`` are the texts that each group's centre is fitted to.

    The first centre is the group's median with independent spreads. Each step
    then takes the central rows and fits mean and covariance to them, which
    never raises the covariance's determinant. Only sums for each group are shuffled.
    """
    medians = members.groupBy("group").agg(*(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in SHARES))
    model = medians.select("group", *(F.get(name, 1).alias(f"m{i}") for i, name in enumerate(SHARES)), *(
        (F.pow((F.get(name, 2) - F.get(name, 0)) / 1.35, 2) + FLOOR[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}")
        for i, name in enumerate(SHARES) for j in range(i + 1)))
    for step in range(STEPS + 1):
        factor, distance = _distance([F.col(f"m{i}") for i in range(len(SHARES))], [[F.col(f"c{i}{j}") for j in range(i + 1)] for i in range(len(SHARES))])
        for name, column in factor.items():
            model = model.withColumn(name, column)
        if step == STEPS:
            return rows.join(model, "group").select(*rows.columns, distance.alias("distance"))
        measured = members.join(model, "group").select(*members.columns, distance.alias("distance"))
        edge = measured.groupBy("group").agg(F.percentile_approx("distance", CENTRAL).alias("edge"))
        sums = measured.join(edge, "group").where("distance <= edge").groupBy("group").agg(
            *(F.avg(name).alias(f"m{i}") for i, name in enumerate(SHARES)),
            *((CONSISTENT * F.covar_pop(a, SHARES[j]) + (FLOOR[i] if i == j else 0.0)).alias(f"c{i}{j}") for i, a in enumerate(SHARES) for j in range(i + 1)))
        model = sums.checkpoint()
    raise AssertionError


def apply_rules(documents: DataFrame) -> DataFrame:
    """Judge each document: its counts, ``base_failed``, ``distance`` and ``kept``.

    Takes ``doc_id, text, lang, source`` and ignores other columns; null languages
    and sources are groups of their own. ``base_failed`` holds for fewer than 10 words, or more than 20% of the
    words in repeated five-word runs. A null text has no words and fails. Only
    texts that pass are measured against each other; the others have a null
    distance. Repeated rows are judged alike. An empty table gives an empty result.
    """
    counts = text_statistics(documents)
    counts = counts.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).checkpoint()
    sound = counts.where(~F.col("base_failed")).select(
        "*", F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"), F.sqrt(F.col("n_symbols") / F.col("word_chars")).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(5))).alias("dup_lines"), F.sqrt(F.col("n_repeat_words") / F.col("n_words")).alias("repeats"))
    by_both = sound.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = by_both.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    own, language = F.to_json(F.struct("lang", "source")), F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    names = by_both.join(by_lang.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l"))).select(
        own.alias("own"), language.alias("language"), F.when(F.col("n") >= LEAST_GROUP, own)
        .when(F.col("n_lang") >= LEAST_GROUP, language).otherwise("all").alias("group")).checkpoint()
    grouped = sound.withColumn("own", own).join(names.select("own", "group"), "own").drop("own")
    # A language or the whole corpus is fitted to all its texts, those of large groups too, if any row needs it.
    fitted = names.select("own", F.explode(F.array("own", "language", F.lit("all"))).alias("group")).join(names.select("group").distinct(), "group", "left_semi")
    members = sound.select(own.alias("own"), *SHARES).join(fitted, "own").select("group", *SHARES)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = robust_distances(grouped, members).select(*columns, "distance", (F.col("distance") <= LIMIT).alias("kept"))
    return judged.unionByName(counts.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def apply_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return apply_rules(read_table(spark, folder, "documents"))
