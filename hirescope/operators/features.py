"""Feature operators: annual pay, degree level, posting-date parts, pay band, full-time flag.

Rules are parameters whose defaults live in :mod:`hirescope.functions.rules`;
each rule table folds into one ``CASE`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import rules
from hirescope.functions.text import col_of


def pay_factor(frequency: Column, factors=rules.PAY_FACTORS) -> Column:
    """Annualization factor from a frequency text: the first rule whose substring occurs
    in the lower-cased text, else 1 (NULL and unknown frequencies included)."""
    low = F.lower(frequency)
    expr = F.lit(1.0)
    for needles, factor in reversed(factors):
        cond = None
        for needle in needles:
            hit = F.coalesce(low.contains(needle), F.lit(False))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(float(factor))).otherwise(expr)
    return expr


def annualize_salary(
    df: DataFrame,
    low: str = "salary_range_from",
    high: str = "salary_range_to",
    frequency: str = "salary_frequency",
    factors=rules.PAY_FACTORS,
) -> DataFrame:
    """Add ``salary_annual_from``, ``salary_annual_to`` and their mean ``salary_mid_annual``.

    Bounds must already be doubles (see ``parse_money``). A NULL bound gives a
    NULL midpoint. No range check is made.
    """
    factor = pay_factor(col_of(frequency), factors)
    df = df.withColumns(
        {
            "salary_annual_from": col_of(low) * factor,
            "salary_annual_to": col_of(high) * factor,
        }
    )
    return df.withColumn(
        "salary_mid_annual", (F.col("salary_annual_from") + F.col("salary_annual_to")) / 2.0
    )


def degree_level_expr(
    text: Column, degree_rules=rules.DEGREE_RULES, default: str = rules.DEGREE_DEFAULT
) -> Column:
    """Label of the first rule with a pattern found in the lower-cased text, else ``default``."""
    low = F.lower(text)
    expr = F.lit(default)
    for label, patterns in reversed(degree_rules):
        alternation = "|".join(f"(?:{p})" for p in patterns)
        expr = F.when(F.coalesce(low.rlike(alternation), F.lit(False)), F.lit(label)).otherwise(
            expr
        )
    return expr


def add_degree_level(
    df: DataFrame,
    source: str = "minimum_qual_requirements",
    degree_rules=rules.DEGREE_RULES,
    default: str = rules.DEGREE_DEFAULT,
) -> DataFrame:
    """Add ``degree_level``: the highest degree the qualification text mentions. Never NULL."""
    return df.withColumn("degree_level", degree_level_expr(col_of(source), degree_rules, default))


def add_temporal_features(
    df: DataFrame, date_column: str = "posting_date", as_of: Column | None = None
) -> DataFrame:
    """Add ``posting_year``, ``posting_month``, ``posting_quarter`` (``Q1``-``Q4``) and
    ``days_since_posted``.

    Age is counted to ``as_of``, which defaults to the latest date of the input
    itself, planned as a scalar subquery: building the plan starts no job, and
    the subquery reads only the date column. A NULL date gives four NULLs.
    """
    d = col_of(date_column)
    anchor = as_of if as_of is not None else df.agg(F.max(d)).scalar()
    return df.withColumns(
        {
            "posting_year": F.year(d),
            "posting_month": F.month(d),
            "posting_quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
            "days_since_posted": F.datediff(anchor, d),
        }
    )


def salary_band_expr(
    mid: Column,
    bands=rules.SALARY_BANDS,
    below: str = rules.BAND_BELOW,
    unknown: str = rules.BAND_UNKNOWN,
) -> Column:
    """Band label: each edge belongs to the higher band; NULL is ``unknown``. Never NULL."""
    expr = F.lit(below)
    for edge, label in bands:
        expr = F.when(mid >= F.lit(float(edge)), F.lit(label)).otherwise(expr)
    return F.when(mid.isNull(), F.lit(unknown)).otherwise(expr)


def add_salary_band(df: DataFrame, mid: str = "salary_mid_annual", bands=rules.SALARY_BANDS) -> DataFrame:
    """Add ``salary_band`` from the annual midpoint."""
    return df.withColumn("salary_band", salary_band_expr(col_of(mid), bands))


def add_full_time_flag(
    df: DataFrame,
    source: str = "full_time_part_time_indicator",
    codes: dict[str, int] = rules.EMPLOYMENT_CODES,
) -> DataFrame:
    """Add ``is_full_time``: the upper-cased, untrimmed indicator mapped through ``codes``;
    anything else is NULL, and a missing column gives NULL for every row."""
    if source not in df.columns:
        return df.withColumn("is_full_time", F.lit(None).cast("int"))
    up = F.upper(col_of(source))
    expr = F.lit(None).cast("int")
    for code, value in codes.items():
        expr = F.when(up == F.lit(code), F.lit(value)).otherwise(expr)
    return df.withColumn("is_full_time", expr.cast("int"))


def add_all_features(df: DataFrame) -> DataFrame:
    """Annual pay, degree level, date parts, pay band and full-time flag, in that order."""
    return (
        df.transform(annualize_salary)
        .transform(add_degree_level)
        .transform(add_temporal_features)
        .transform(add_salary_band)
        .transform(add_full_time_flag)
    )
