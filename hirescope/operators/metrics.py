"""Hiring and pay metrics over the analysis table.

"Salary" is ``salary_mid_annual``. Ties at a cut are broken by the group key
ascending (NULL last) so results are repeatable. Per-group winners are found
with aggregates (``min`` of an ordering struct), which combine map-side before
the shuffle, so a hot agency or category never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import rules
from hirescope.functions.text import col_of

SALARY = "salary_mid_annual"


def top_categories(df: DataFrame, k: int = 10, category: str = "job_category") -> DataFrame:
    """The ``k`` categories with most rows: ``(job_category, posting_count)``, descending.

    Sort and limit plan as a top-k (``TakeOrderedAndProject``): each task keeps
    only its best ``k`` groups.
    """
    return (
        df.groupBy(col_of(category).alias(category))
        .agg(F.count(F.lit(1)).alias("posting_count"))
        .orderBy(F.col("posting_count").desc(), F.col(category).asc_nulls_last())
        .limit(k)
    )


def category_salary_stats(
    df: DataFrame, categories: DataFrame | list[str], category: str = "job_category"
) -> DataFrame:
    """Average, lowest and highest salary and row count for the listed categories.

    ``categories`` is a list or a one-column DataFrame of category names; a
    DataFrame is joined as a semi-join. A NULL category never matches.
    """
    if isinstance(categories, list):
        kept = df.where(col_of(category).isin(categories))
    else:
        keys = categories.select(F.col(categories.columns[0]).alias("__category")).where(
            F.col("__category").isNotNull()
        )
        kept = df.join(keys, col_of(category) == F.col("__category"), "left_semi")
    return (
        kept.groupBy(col_of(category).alias(category))
        .agg(
            F.avg(SALARY).alias("avg_salary"),
            F.min(SALARY).alias("min_salary"),
            F.max(SALARY).alias("max_salary"),
            F.count(F.lit(1)).alias("count"),
        )
        .orderBy(F.col("avg_salary").desc(), F.col(category).asc_nulls_last())
    )


def degree_salary(df: DataFrame) -> DataFrame:
    """``(degree_level, avg_salary, count)`` by average descending."""
    return (
        df.groupBy("degree_level")
        .agg(F.avg(SALARY).alias("avg_salary"), F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("avg_salary").desc(), F.col("degree_level").asc_nulls_last())
    )


def _best_first(salary: Column, title: Column) -> Column:
    """Ordering struct whose minimum is the best-paid row, ties to the first title (NULL last)."""
    return F.struct(
        (-salary).alias("neg_salary"),
        title.isNull().alias("title_missing"),
        title.alias("title"),
    )


def top_posting_per_agency(
    df: DataFrame, agency: str = "agency", title: str = "business_title"
) -> DataFrame:
    """Exactly one best-paid row per agency (NULL agency is its own group).

    The winner is the minimum of an ordering struct, a plain aggregate with a
    map-side partial step, instead of a window that would sort each agency.
    """
    best = (
        df.groupBy(col_of(agency).alias("agency"))
        .agg(F.min(_best_first(col_of(SALARY), col_of(title))).alias("best"))
    )
    return best.select(
        "agency",
        F.col("best.title").alias("business_title"),
        (-F.col("best.neg_salary")).alias(SALARY),
    ).orderBy(F.col(SALARY).desc(), F.col("agency").asc_nulls_last())


def recent_agency_salary(
    df: DataFrame,
    days: int = 730,
    agency: str = "agency",
    date_column: str = "posting_date",
    as_of: Column | None = None,
) -> DataFrame:
    """Average salary and row count per agency over rows dated within ``days`` of the anchor.

    The anchor defaults to the latest date of the input (a scalar subquery, no
    job while planning). Rows exactly ``days`` before the anchor are kept.
    """
    d = col_of(date_column)
    anchor = as_of if as_of is not None else df.agg(F.max(d)).scalar()
    return (
        df.where(d >= F.date_sub(anchor, days))
        .groupBy(col_of(agency).alias("agency"))
        .agg(F.avg(SALARY).alias("avg_salary"), F.count(F.lit(1)).alias("posting_count"))
        .orderBy(F.col("avg_salary").desc(), F.col("agency").asc_nulls_last())
    )


def skill_mentions(df: DataFrame, source: str = "preferred_skills", keep: list[str] | None = None) -> DataFrame:
    """One row per skill mention (``skill``), carrying only the ``keep`` columns."""
    from hirescope.functions.text import explode_array, skill_tokens

    return explode_array(df, skill_tokens(source), "skill", keep)


def top_paid_skills(df: DataFrame, min_count: int = 5, k: int = 20) -> DataFrame:
    """The ``k`` skills with the highest average salary among those with at least
    ``min_count`` mentions: ``(skill, avg_salary, count)``.

    Only the salary travels through the explode, so the exploded rows stay narrow.
    """
    return (
        skill_mentions(df, keep=[SALARY])
        .groupBy("skill")
        .agg(F.avg(SALARY).alias("avg_salary"), F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
        .orderBy(F.col("avg_salary").desc(), F.col("skill").asc())
        .limit(k)
    )


def degree_ladder(degree_stats: DataFrame, ladder: list[str] = rules.DEGREE_LADDER) -> DataFrame:
    """Degree statistics with ``ladder_position`` (1 = lowest degree), ordered by it.

    Levels absent from the input are absent here; positions are not renumbered.
    """
    position = F.array_position(F.array(*[F.lit(x) for x in ladder]), F.col("degree_level"))
    return (
        degree_stats.withColumn("ladder_position", position.cast("int"))
        .orderBy("ladder_position")
    )


def top_agencies(ranked: DataFrame, metric: str, n: int = 15) -> DataFrame:
    """First ``n`` rows by ``metric`` descending, ties by agency ascending, NULL last."""
    return ranked.orderBy(F.col(metric).desc(), F.col("agency").asc_nulls_last()).limit(n)
