"""Joins with the agency directory and the civil service title table.

Lookup sides are joined without a broadcast hint: their Parquet size is known
when planning and adaptive execution measures it again at run time, so Spark
broadcasts them while they are small and falls back to a shuffle join if a
lookup ever grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import normal_name

SALARY = "salary_mid_annual"


def _unique_matches(names: DataFrame) -> DataFrame:
    """``(norm, n_agencies, agency_id)`` per normal form: how many agencies carry it."""
    return names.groupBy("norm").agg(
        F.countDistinct("agency_id").alias("n_agencies"), F.min("agency_id").alias("agency_id")
    )


def _directory_lookups(agencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    by_name = _unique_matches(
        agencies.select(normal_name("agency_name").alias("norm"), "agency_id")
    ).select(F.col("norm"), F.col("n_agencies").alias("name_n"), F.col("agency_id").alias("name_id"))
    by_alias = _unique_matches(
        agencies.select(F.explode("aliases").alias("alias"), "agency_id").select(
            normal_name("alias").alias("norm"), "agency_id"
        )
    ).select(F.col("norm"), F.col("n_agencies").alias("alias_n"), F.col("agency_id").alias("alias_id"))
    return by_name, by_alias


def resolve_agency(df: DataFrame, agencies: DataFrame, column: str = "agency") -> DataFrame:
    """Add ``agency_id``: the directory agency a spelling resolves to by a unique name
    or, failing that, a unique alias match of its normal form; NULL otherwise."""
    by_name, by_alias = _directory_lookups(agencies)
    keyed = df.withColumn("__norm", F.nullif(normal_name(column), F.lit("")))
    joined = keyed.join(by_name, keyed["__norm"] == by_name["norm"], "left").drop("norm")
    joined = joined.join(by_alias, joined["__norm"] == by_alias["norm"], "left").drop("norm")
    agency_id = F.when(F.col("name_n") == 1, F.col("name_id")).when(
        F.col("name_n").isNull() & (F.col("alias_n") == 1), F.col("alias_id")
    )
    return joined.withColumn("agency_id", agency_id.cast("bigint")).drop(
        "__norm", "name_n", "name_id", "alias_n", "alias_id"
    )


def resolved_agency_salary(salaried: DataFrame, agencies: DataFrame) -> DataFrame:
    """Average salary per directory agency after resolving raw spellings.

    ``(agency_id, agency_name, avg_salary, posting_count, spellings)``; rows whose
    agency does not resolve (no match, ambiguous, missing) form the group with
    NULL id and name. ``spellings`` counts the distinct cleaned spellings merged.
    """
    rows = resolve_agency(salaried.select("agency", SALARY), agencies)
    per = rows.groupBy("agency_id").agg(
        F.avg(SALARY).alias("avg_salary"),
        F.count(F.lit(1)).alias("posting_count"),
        F.countDistinct("agency").alias("spellings"),
    )
    names = agencies.select("agency_id", "agency_name")
    return per.join(names, "agency_id", "left").select(
        "agency_id", "agency_name", "avg_salary", "posting_count", F.col("spellings").cast("bigint")
    )


def agency_name_resolution(raw: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per distinct raw agency spelling (NULL included): row count, match type and agency id.

    The normal form trims and collapses white space and upper-cases. A spelling
    matches by ``name`` when exactly one canonical name has its normal form,
    else by ``alias`` when exactly one agency has such an alias; two or more at
    the first level that matches is ``ambiguous``; otherwise ``none``.
    """
    spellings = raw.groupBy("agency").agg(F.count(F.lit(1)).alias("row_count"))
    spellings = spellings.withColumn("norm", F.nullif(normal_name("agency"), F.lit("")))
    by_name, by_alias = _directory_lookups(agencies)
    joined = spellings.join(by_name, "norm", "left").join(by_alias, "norm", "left")
    match_type = (
        F.when(F.col("name_n") == 1, "name")
        .when(F.col("name_n") >= 2, "ambiguous")
        .when(F.col("alias_n") == 1, "alias")
        .when(F.col("alias_n") >= 2, "ambiguous")
        .otherwise("none")
    )
    agency_id = (
        F.when(F.col("name_n") == 1, F.col("name_id"))
        .when(F.col("name_n").isNull() & (F.col("alias_n") == 1), F.col("alias_id"))
    )
    return joined.select(
        F.col("agency").alias("raw_agency"),
        "row_count",
        match_type.alias("match_type"),
        agency_id.cast("bigint").alias("agency_id"),
    )


def title_pay_outliers(salaried: DataFrame, titles: DataFrame) -> DataFrame:
    """Salaried rows paid below their title's floor or above its ceiling, with the range."""
    rows = salaried.select(
        "job_id", "posting_type", F.trim("title_code_no").alias("title_code_no"), SALARY
    )
    joined = rows.join(
        titles.select(F.col("title_code").alias("title_code_no"), "pay_floor", "pay_ceiling"),
        "title_code_no",
    )
    direction = F.when(F.col(SALARY) < F.col("pay_floor"), "below").when(
        F.col("pay_ceiling").isNotNull() & (F.col(SALARY) > F.col("pay_ceiling")), "above"
    )
    return joined.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        "job_id", "posting_type", "title_code_no", SALARY, "pay_floor", "pay_ceiling", "direction"
    )


def title_codes_without_postings(raw: DataFrame, titles: DataFrame) -> DataFrame:
    """Titles whose code no posting uses (posting codes trimmed of spaces)."""
    used = raw.select(F.trim("title_code_no").alias("title_code")).where(
        F.col("title_code").isNotNull()
    )
    return titles.join(used.distinct(), "title_code", "left_anti").select("title_code", "title_name")


def title_pay_position(salaried: DataFrame, titles: DataFrame) -> DataFrame:
    """Per (title_code, agency): salaried rows of titles found in the title table, the
    average position of pay inside the official range, and the shares paid below
    the floor and above the ceiling.

    Position is (salary - floor) / (ceiling - floor); titles without a ceiling
    above their floor do not enter the average (NULL when none do).
    """
    rows = salaried.select("agency", F.trim("title_code_no").alias("title_code"), SALARY).join(
        titles.select("title_code", "pay_floor", "pay_ceiling"), "title_code"
    )
    span = F.col("pay_ceiling") - F.col("pay_floor")
    position = F.when(span > 0, (F.col(SALARY) - F.col("pay_floor")) / span)
    n = F.count(F.lit(1))
    return rows.groupBy("title_code", "agency").agg(
        n.alias("posting_count"),
        F.avg(position).alias("avg_position"),
        (F.count_if(F.col(SALARY) < F.col("pay_floor")) / n).alias("below_share"),
        (F.count_if(F.col("pay_ceiling").isNotNull() & (F.col(SALARY) > F.col("pay_ceiling"))) / n).alias(
            "above_share"
        ),
    )
