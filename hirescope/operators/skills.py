"""Preferred-skill reports: mentions, co-occurring pairs, pay premium, approximate top-k.

Skills come from :func:`hirescope.functions.text.skill_tokens`. Per-row work
(distinct skills, their counts, pairs) uses higher-order array functions, so
rows are never re-grouped by a row id; the only shuffles are by skill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import explode_array, skill_tokens, terms, with_counted_distinct

SALARY = "salary_mid_annual"


def skill_mention_counts(raw: DataFrame, source: str = "preferred_skills") -> DataFrame:
    """Per skill: ``mention_count`` (repeats in a row included) and ``posting_count``
    (rows mentioning it at least once)."""
    tokens = raw.select(skill_tokens(source).alias("__skills"))
    runs = with_counted_distinct(tokens, F.col("__skills"), "runs")
    per_row = explode_array(runs, F.col("runs"), "s")
    return per_row.groupBy(F.col("s.value").alias("skill")).agg(
        F.sum("s.n").cast("bigint").alias("mention_count"),
        F.count(F.lit(1)).alias("posting_count"),
    )


def skill_pair_counts(raw: DataFrame, min_count: int = 5, source: str = "preferred_skills") -> DataFrame:
    """Unordered pairs of different skills asked for in the same row, with the number
    of rows holding both; pairs in fewer than ``min_count`` rows are dropped.

    ``skill_a`` sorts before ``skill_b`` in binary order. Pairs are formed inside
    each row only (the pairs a row asks for), then counted by pair with map-side
    combining.
    """
    rows = raw.select(F.array_sort(F.array_distinct(skill_tokens(source))).alias("__skills"))
    skills = F.col("__skills")
    pairs = F.flatten(
        F.transform(
            skills,
            lambda a, i: F.transform(
                F.slice(skills, i + 2, F.greatest(F.size(skills), F.lit(1))),
                lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")),
            ),
        )
    )
    return (
        explode_array(rows, pairs, "p")
        .groupBy("p.skill_a", "p.skill_b")
        .agg(F.count(F.lit(1)).alias("posting_count"))
        .where(F.col("posting_count") >= min_count)
    )


def skill_salary_premium(salaried: DataFrame, min_rows: int = 20, source: str = "preferred_skills") -> DataFrame:
    """Per skill mentioned in at least ``min_rows`` salaried rows: those rows' count and
    mean salary, the mean salary of all other salaried rows, and the difference.

    The "all other rows" mean comes from the overall total minus the skill's own
    rows; the totals are one scalar subquery.
    """
    per_skill = (
        explode_array(salaried, F.array_distinct(skill_tokens(source)), "skill", [SALARY])
        .groupBy("skill")
        .agg(
            F.count(F.lit(1)).alias("with_count"),
            F.avg(SALARY).alias("with_avg"),
            F.sum(SALARY).alias("__with_sum"),
        )
        .where(F.col("with_count") >= min_rows)
    )
    totals = salaried.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum(SALARY).alias("s")))
    total = totals.scalar()
    rest_n = total["n"] - F.col("with_count")
    without = F.when(
        rest_n > 0, ((total["s"] - F.col("__with_sum")) / rest_n).cast("double")
    )
    return per_skill.select(
        "skill",
        "with_count",
        "with_avg",
        without.alias("without_avg"),
        (F.col("with_avg") - without).alias("premium"),
    )


def skill_names(source: str = "preferred_skills") -> Column:
    """Array of the skills a text mentions, each as its terms joined by single spaces."""
    names = F.transform(skill_tokens(source), lambda mention: F.array_join(terms(mention), " "))
    return F.filter(names, lambda name: name != "")


def known_skills(raw: DataFrame, min_mentions: int = 5, source: str = "preferred_skills") -> DataFrame:
    """Skills with at least ``min_mentions`` mentions, with their number of terms (``length``)."""
    counted = explode_array(raw, skill_names(source), "skill").groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_mentions).select("skill", F.size(F.split("skill", " ")).alias("length"))


def phrases_of(raw: DataFrame, texts: list[str], lengths: list[int]) -> DataFrame:
    """``job_id`` and ``skill`` for each run of as many terms as one of the ascending ``lengths`` in its texts.

    Where a text ends too early for a length, ``skill`` is null.
    """
    words = F.explode(F.array(*[terms(text) for text in texts])).alias("words")
    # Each term with those after it; null beyond the end of the text.
    following = [F.slice("words", at + 1, F.size("words")).alias(f"w{at}") for at in range(lengths[-1])]
    runs = explode_array(raw.select("job_id", words), F.arrays_zip(*following), "run", ["job_id"])
    names = [
        F.when(F.col(f"run.w{length - 1}").isNotNull(), F.concat_ws(" ", *[f"run.w{at}" for at in range(length)]))
        for length in lengths
    ]
    return runs.select("job_id", F.explode(F.array(*names)).alias("skill"))


def unlisted_skills(
    raw: DataFrame, known: DataFrame, texts: list[str], source: str = "preferred_skills"
) -> DataFrame:
    """``(job_id, skill)`` for each known skill that a job's texts name but none of its skill lists mention.

    A text names a skill when the skill's terms follow one another in it. Each term begins
    a run of as many terms as each length that known skills have. These are looked up in
    ``known``, which Spark sends to every task only while it is small.
    """
    # A mention is at most 60 characters long, so there are at most 30 different lengths.
    lengths = sorted(row["length"] for row in known.select("length").distinct().collect()) or [1]
    phrases = phrases_of(raw, texts, lengths)
    found = phrases.join(known, "skill", "left_semi").select("job_id", "skill", F.lit(False).alias("listed"))
    listed = explode_array(raw, skill_names(source), "skill", ["job_id"]).withColumn("listed", F.lit(True))
    per_job = found.unionByName(listed).groupBy("job_id", "skill").agg(F.max("listed").alias("listed"))
    return per_job.where(~F.col("listed")).select("job_id", "skill")


def approx_top_skills(
    raw: DataFrame, k: int = 20, tracked: int = 10000, source: str = "preferred_skills"
) -> DataFrame:
    """Approximately the ``k`` most mentioned skills with bounded memory per task.

    A mergeable sketch tracks ``tracked`` skills. Its counts are off by at most
    3.5 / ``tracked`` of all mentions.
    """
    mentions = explode_array(raw, skill_tokens(source), "skill")
    top = mentions.agg(F.expr(f"approx_top_k(skill, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias("skill", "mention_count"))
