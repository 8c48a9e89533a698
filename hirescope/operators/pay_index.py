"""A pay index over the years that compares each civil service title only with itself."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALARY = "salary_mid_annual"


def year_comparisons(salaried: DataFrame) -> DataFrame:
    """For every two years with a shared title: how much weight it has, and how pay differs.

    ``weight`` sums n1 * n2 / n over the titles found in both years, where n1 and n2 are a
    title's rows in these years and n its rows in all. ``gain`` sums the same weights times
    the difference of the title's mean log pay. A year compared with itself gives its
    ``posting_count``.
    """
    title = F.nullif(F.trim("title_code_no"), F.lit(""))
    rows = salaried.select("posting_year", title.alias("title"), F.log(SALARY).alias("pay")).dropna()
    cells = rows.groupBy("title", "posting_year").agg(F.count(F.lit(1)).alias("n"), F.avg("pay").alias("pay"))
    # A title has at most one cell for each calendar year.
    titles = cells.groupBy("title").agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("posting_year", "n", "pay")).alias("years")
    )
    pairs = titles.select("total", "years", F.explode("years").alias("a")).select(
        "total", "a", F.explode("years").alias("b")
    )
    weight = F.col("a.n") * F.col("b.n") / F.col("total")
    return pairs.groupBy(F.col("a.posting_year").alias("posting_year"), F.col("b.posting_year").alias("other_year")).agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * (F.col("a.pay") - F.col("b.pay"))).alias("gain"),
        F.sum("a.n").alias("posting_count"),
    )


def solve_years(comparisons: pd.DataFrame) -> pd.DataFrame:
    """The index of each year from the comparisons of all years, by least squares.

    The base year has the most rows (on a tie, the earliest) and stands at 100. Years that
    no chain of comparisons links to it get None.
    """
    own = comparisons[comparisons.posting_year == comparisons.other_year].sort_values("posting_year")
    years, counts = own.posting_year.to_numpy(), own.posting_count.to_numpy()
    at = np.searchsorted(years, comparisons.posting_year), np.searchsorted(years, comparisons.other_year)
    weights, gains = np.zeros((2, len(years), len(years)))
    weights[at], gains[at] = comparisons.weight, comparisons.gain
    base = int(np.argmax(counts))
    linked = np.arange(len(years)) == base
    while (grown := (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = grown
    free = linked & (np.arange(len(years)) != base)
    # Each year's effect is such that its weighted differences from all others match the gains.
    balance = np.diag(weights.sum(axis=1)) - weights
    effects = np.zeros(len(years))
    effects[free] = np.linalg.solve(balance[np.ix_(free, free)], gains.sum(axis=1)[free])
    index = [100 * float(np.exp(e)) if known else None for e, known in zip(effects, linked)]
    return pd.DataFrame({"posting_year": years, "posting_count": counts, "pay_index": pd.Series(index, dtype="object")})


def pay_index_by_year(salaried: DataFrame) -> DataFrame:
    """How advertised pay for the same titles moved: rows and pay index for each posting year.

    The index is the year effect in the least-squares fit of log pay as a title effect plus
    a year effect over all rows with a year and a title code. Titles drop out of its
    equations, which leaves one unknown for each year: Spark sums up the comparisons of
    years, and one task solves for the years.
    """
    # One row for each two calendar years, whatever the size of the table.
    return year_comparisons(salaried).groupBy().applyInPandas(
        solve_years, "posting_year int, posting_count bigint, pay_index double"
    )
