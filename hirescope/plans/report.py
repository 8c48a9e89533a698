"""The hiring and pay report: six metrics from one pass over the postings.

The narrow analysis columns the metrics need are built once and checkpointed
to the shared checkpoint folder, which cuts the lineage: the six metrics then
read that table instead of each re-reading and re-parsing the raw export, and
a lost executor recomputes from the checkpoint, not from the export.

The result is one long table, one row per reported item:

========================  =========================  ==================  =============================
kpi                       subject                    detail              salary
========================  =========================  ==================  =============================
top_categories            job category               --                  --
category_salary_stats     job category               --                  average (min/max filled)
degree_salary             degree level               --                  average
top_posting_per_agency    agency                     business title      best posting's salary
recent_agency_salary      agency                     --                  average over 730 days
top_paid_skills           skill                      --                  average
========================  =========================  ==================  =============================

``posting_count`` is the rows behind each item and ``rank`` its 1-based place
in the metric's own order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators import cleaning, metrics
from hirescope.plans.analysis import analysis_table
from hirescope.sources.files import ensure_checkpoint_dir

REPORT_COLUMNS = [
    "job_category",
    "agency",
    "business_title",
    "degree_level",
    "posting_date",
    "salary_mid_annual",
    "preferred_skills",
]


def _ranked(df: DataFrame, kpi: str, order: list, **cols) -> DataFrame:
    names = ["subject", "detail", "salary", "min_salary", "max_salary", "posting_count"]
    exprs = []
    for name in names:
        value = cols.get(name)
        kind = "bigint" if name == "posting_count" else ("double" if "salary" in name else "string")
        exprs.append((value if value is not None else F.lit(None)).cast(kind).alias(name))
    # Each metric result is already aggregated (one row per category, agency or
    # skill), so ranking it in one window is bounded by the number of groups.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return df.select(F.lit(kpi).alias("kpi"), rank.alias("rank"), *exprs)


def hiring_kpi_report(raw: DataFrame, eager: bool = True) -> DataFrame:
    """All six hiring and pay metrics as one long table (see the module docstring)."""
    ensure_checkpoint_dir(raw.sparkSession)
    base = analysis_table(raw).select(*REPORT_COLUMNS).checkpoint(eager=eager)
    salaried = base.transform(cleaning.valid_salary)

    top = metrics.top_categories(base)
    stats = metrics.category_salary_stats(salaried, top.select("job_category"))
    degree = metrics.degree_salary(salaried)
    best = metrics.top_posting_per_agency(salaried)
    recent = metrics.recent_agency_salary(salaried)
    skills = metrics.top_paid_skills(salaried)

    parts = [
        _ranked(
            top, "top_categories",
            [F.col("posting_count").desc(), F.col("job_category").asc_nulls_last()],
            subject=F.col("job_category"), posting_count=F.col("posting_count"),
        ),
        _ranked(
            stats, "category_salary_stats",
            [F.col("avg_salary").desc(), F.col("job_category").asc_nulls_last()],
            subject=F.col("job_category"), salary=F.col("avg_salary"),
            min_salary=F.col("min_salary"), max_salary=F.col("max_salary"),
            posting_count=F.col("count"),
        ),
        _ranked(
            degree, "degree_salary",
            [F.col("avg_salary").desc(), F.col("degree_level").asc_nulls_last()],
            subject=F.col("degree_level"), salary=F.col("avg_salary"), posting_count=F.col("count"),
        ),
        _ranked(
            best, "top_posting_per_agency",
            [F.col("salary_mid_annual").desc(), F.col("agency").asc_nulls_last()],
            subject=F.col("agency"), detail=F.col("business_title"),
            salary=F.col("salary_mid_annual"),
        ),
        _ranked(
            recent, "recent_agency_salary",
            [F.col("avg_salary").desc(), F.col("agency").asc_nulls_last()],
            subject=F.col("agency"), salary=F.col("avg_salary"),
            posting_count=F.col("posting_count"),
        ),
        _ranked(
            skills, "top_paid_skills",
            [F.col("avg_salary").desc(), F.col("skill").asc()],
            subject=F.col("skill"), salary=F.col("avg_salary"), posting_count=F.col("count"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
