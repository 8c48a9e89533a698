"""Jobs whose results are approximate, sampled or learned, checked against exact or
brute-force versions computed here; plus the laws of the versioning jobs."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck_rows, tables_dir
from hirescope.operators import similarity, versions
from hirescope.plans import jobs, jobs_sql
from hirescope.schema import RAW_COLUMNS
from hirescope.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_approx_quantiles_within_rank_bound(spark, folder):
    got = {r["job_category"]: r for r in jobs.approx_salary_quantiles_by_category(spark, folder).collect()}
    sal = jobs.salaried_analysis_table(spark, folder).select("job_category", "salary_mid_annual").toPandas()
    for cat, grp in sal.groupby("job_category"):
        values = sorted(grp["salary_mid_annual"])
        n = len(values)
        row = got[cat]
        assert row["n"] == n
        for p, col in [(50, "p50"), (90, "p90")]:
            k = math.ceil(p * n / 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{cat} {col} not a salary of the category"
            assert min(abs(r - k) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_titles_within_five_percent(spark, folder):
    got = {r["agency"]: r for r in jobs.approx_distinct_titles_by_agency(spark, folder).collect()}
    raw = tables.postings(spark, folder).select("agency", "business_title").toPandas()
    def clean(s):
        return None if s is None or s.strip(" ") == "" else s.strip(" ")

    raw["a"] = raw["agency"].map(clean)
    raw["t"] = raw["business_title"].map(clean)
    assert len(got) == raw["a"].nunique(dropna=False)
    for a, grp in raw.groupby("a", dropna=False):
        key = None if (isinstance(a, float) and math.isnan(a)) else a
        exact = grp["t"].dropna().nunique()
        row = got[key]
        assert row["posting_count"] == len(grp)
        assert math.floor(exact * 0.95) <= row["distinct_titles"] <= math.ceil(exact * 1.05)


def test_approx_top_skills_bounds(spark, folder):
    exact = {r[0]: r[1] for r in duck_rows(folder, jobs_sql.SKILL_MENTION_COUNTS)}
    total = sum(exact.values())
    ordered = sorted(exact.values(), reverse=True)
    t20 = ordered[19] if len(ordered) >= 20 else 0
    got = {r["skill"]: r["mention_count"] for r in jobs.approx_top_skills(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    for skill, count in got.items():
        assert abs(count - exact[skill]) <= 0.001 * total
        assert exact[skill] >= t20 - 0.002 * total
    for skill, count in exact.items():
        if count > t20 + 0.002 * total:
            assert skill in got


def test_stratified_sample_bounds(spark, folder):
    sample = jobs.stratified_posting_sample(spark, folder)
    raw = tables.postings(spark, folder)
    key = F.coalesce(F.nullif(F.trim("job_category"), F.lit("")), F.lit("Unspecified"))
    n = dict(raw.groupBy(key).count().collect())
    kept = dict(sample.groupBy(key).count().collect())
    for cat, total in n.items():
        k = kept.get(cat, 0)
        assert abs(k - 0.1 * total) <= 4 * math.sqrt(0.09 * total) + 1
    # Every sampled row is an input row, never more often than it occurs.
    assert sample.exceptAll(raw).count() == 0


def test_preview_rows_are_distinct_input_rows(spark, folder):
    got = jobs.preview_rows(spark, folder)
    cols = got.columns
    assert got.count() == 5
    assert got.exceptAll(tables.postings(spark, folder).select(*cols)).count() == 0


def _jaccard_pairs(rows, threshold):
    import regex

    def shingles(text):
        t = regex.findall(r"\p{L}+", text.lower())
        return {" ".join(t[i:i + 3]) for i in range(len(t) - 2)}

    sets: dict[str, list[set]] = {}
    for job, text in rows:
        if text is None:
            continue
        s = shingles(text)
        if s:
            sets.setdefault(job, []).append(s)
    out = {}
    for a, b in combinations(sorted(sets, key=lambda j: (int(j), j)), 2):
        best = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        if best >= threshold:
            out[(a, b)] = best
    return out


def test_near_duplicates_against_brute_force(spark):
    where = tables_dir("sf0.001")
    raw = tables.postings(spark, where).select("job_id", "job_description")
    exact = _jaccard_pairs([tuple(r) for r in raw.collect()], 0.8)
    got = {(r["job_a"], r["job_b"]): r["similarity"] for r in jobs.near_duplicate_descriptions(spark, where).collect()}
    for pair, sim in got.items():
        assert pair in exact and abs(exact[pair] - sim) < 1e-12
    assert len(got) >= 0.95 * len(exact)


def test_near_duplicates_small_edits(spark):
    # Made-up descriptions: a base text, a one-word edit of it, and an unrelated text.
    base = " ".join(f"word{chr(97 + i % 26)}{i // 26}" for i in range(80)).replace("0", "")
    words = base.split()
    edited = " ".join(words[:40] + ["changed"] + words[41:])
    rows = [("10", base), ("11", edited), ("12", "entirely different text about other things here"), ("13", base), ("10", None)]
    df = spark.createDataFrame(rows, "job_id string, job_description string")
    got = {(r["job_a"], r["job_b"]): r["similarity"] for r in similarity.near_duplicate_jobs(df).collect()}
    exact = _jaccard_pairs(rows, 0.8)
    assert got.keys() == exact.keys()
    assert got[("10", "13")] == 1.0


def test_near_duplicates_report_the_best_pair_of_descriptions(spark, monkeypatch):
    # Made-up jobs with two descriptions each; the closest pair is withheld from the candidates.
    base = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    closest = " ".join(base), " ".join(base[:-1] + ["other"])
    weaker = " ".join(["first", *base[1:]]), " ".join(base[:99] + ["middle"] + base[100:])
    rows = [("1", closest[0]), ("1", weaker[0]), ("2", closest[1]), ("2", weaker[1]), ("3", "unlike the other texts")]
    exact = _jaccard_pairs(rows, 0.8)
    df = spark.createDataFrame(rows, "job_id string, job_description string")
    dids = {hashlib.sha256(text.encode()).hexdigest() for text in closest}
    candidates = similarity.candidate_pairs

    def without_closest(*args):
        pairs = candidates(*args)
        return pairs.where(~(F.col("did_a").isin(dids) & F.col("did_b").isin(dids)))

    monkeypatch.setattr(similarity, "candidate_pairs", without_closest)
    got = {(r["job_a"], r["job_b"]): r["similarity"] for r in similarity.near_duplicate_jobs(df).collect()}
    assert got == pytest.approx(exact)


def test_descriptions_are_signed_where_they_are_read(spark, capsys):
    draw = random.Random(8)
    texts = [[f"w{draw.randrange(10**6)}" for _ in range(60)] for _ in range(300)]
    # Pairs at a similarity just above 0.8: two words replaced within one run of shingles.
    pairs = [(t, t[:20] + ["x", "y"] + t[22:]) for t in texts]
    rows = [(f"{i}{side}", str(i), words) for i, pair in enumerate(pairs) for side, words in zip("ab", pair)]
    described = spark.createDataFrame(rows + [("short", "x", ["a", "b"])], "did string, job_id string, w array<string>")
    signed = similarity.band_keys(described.select("did", "job_id", F.transform("w", lambda w: F.xxhash64(w)).alias("words")), 40, 10)
    signed.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert signed.count() == 600
    found = similarity.candidate_pairs(signed).collect()
    assert {row["did_a"][:-1] == row["did_b"][:-1] for row in found} == {True}
    assert len(found) >= 0.95 * len(pairs)


def test_repost_chains_against_union_find(spark, folder):
    raw = tables.postings(spark, folder).select("job_id", "job_description").toPandas()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in raw.dropna(subset=["job_description"]).groupby("job_description"):
        ids = sorted(set(grp["job_id"]))
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    comps: dict[str, set] = {}
    for j in list(parent):
        comps.setdefault(find(j), set()).add(j)
    expected = {}
    for members in comps.values():
        if len(members) >= 2:
            chain = min(members, key=lambda j: (int(j), j))
            for j in members:
                expected[j] = (chain, len(members))
    got = {r["job_id"]: (r["chain_id"], r["chain_size"]) for r in jobs.repost_chains(spark, folder).collect()}
    assert got == expected


def test_history_laws(spark, folder):
    hist = jobs.posting_version_history(spark, folder)
    h = hist.toPandas()
    for _, grp in h.groupby(["job_id", "posting_type"], dropna=False):
        grp = grp.sort_values("version_no")
        assert list(grp["version_no"]) == list(range(1, len(grp) + 1))
        assert list(grp["is_current"]) == [False] * (len(grp) - 1) + [True]
        vf = list(grp["valid_from"])
        vt = list(grp["valid_to"])
        for i in range(len(grp) - 1):
            assert (pd.isna(vt[i]) and pd.isna(vf[i + 1])) or vt[i] == vf[i + 1]
        assert pd.isna(vt[-1])
    merged = jobs.current_postings_merge(spark, folder)
    assert hist.where("is_current").count() == merged.count()


def test_salary_change_events_against_history(spark, folder):
    h = jobs.posting_version_history(spark, folder).toPandas()
    expected = []
    for (job, ptype), grp in h.groupby(["job_id", "posting_type"], dropna=False):
        grp = grp.sort_values("version_no")
        prev = None
        for i, row in enumerate(grp.itertuples()):
            cur = None if pd.isna(row.salary_mid_annual) else row.salary_mid_annual
            if i > 0 and prev != cur:
                expected.append((job, None if pd.isna(ptype) else ptype, row.version_no, prev, cur))
            prev = cur
    got = [tuple(r)[:5] for r in jobs.salary_change_events(spark, folder).collect()]
    assert_same_rows(got, expected, "salary changes")


def test_merge_change_log_against_brute_force(spark, folder):
    export = tables.postings(spark, folder)
    feed = tables.posting_updates(spark, folder)
    merged = {(r["job_id"], r["posting_type"]): tuple(r) for r in versions.merge_current(export, feed).collect()}
    exported = {(r["job_id"], r["posting_type"]): tuple(r) for r in versions.current_records(versions.tagged_records(export, None)).collect()}
    counts = Counter((r["job_id"], r["posting_type"]) for r in feed.select("job_id", "posting_type").collect())
    expected = []
    for key, n in counts.items():
        if key not in exported:
            change = "inserted"
        elif merged[key] == exported[key]:
            change = "unchanged"
        else:
            change = "updated"
        expected.append((key[0], key[1], n, change))
    assert_same_rows(jobs.merge_change_log(spark, folder).collect(), expected, "change log")


def test_quarantine_and_valid_partition_the_input(spark, folder):
    raw = tables.postings(spark, folder)
    bad = jobs.posting_quarantine(spark, folder).select(*RAW_COLUMNS)
    good = jobs.valid_postings(spark, folder)
    assert bad.count() + good.count() == raw.count()
    assert raw.exceptAll(bad.unionByName(good)).count() == 0


def test_writers_keep_every_row(spark, folder):
    n = tables.postings(spark, folder).count()
    assert sum(r["row_count"] for r in jobs.processed_postings_by_year(spark, folder).collect()) == n
    feed_n = tables.posting_updates(spark, folder).count()
    days = jobs.daily_feed_partition_load(spark, folder).collect()
    assert sum(r["row_count"] for r in days) == feed_n
    again = jobs.daily_feed_partition_load(spark, folder).collect()
    assert sorted(days, key=repr) == sorted(again, key=repr)


def test_partial_day_load_replaces_only_those_days(spark, tmp_path):
    from hirescope.plans import etl

    feed = tables.posting_updates(spark, tables_dir("sf0.01"))
    out = str(tmp_path / "byday")
    full = {r["process_day"]: r["row_count"] for r in etl.load_feed_days(feed, out).collect()}
    day = sorted(d for d in full if d is not None)[0]
    again = {r["process_day"]: r["row_count"] for r in etl.load_feed_days(feed, out, days=[day]).collect()}
    assert again == full


def test_hiring_report_matches_the_single_metrics(spark):
    where = tables_dir("sf0.01")
    rep = jobs.hiring_kpi_report(spark, where)
    top = rep.where("kpi = 'top_categories'").orderBy("rank").select("subject", "posting_count").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in jobs.top_categories(spark, where).collect()]
    skills = rep.where("kpi = 'top_paid_skills'").orderBy("rank").select("subject").collect()
    assert [r[0] for r in skills] == [r[0] for r in jobs.top_paid_skills(spark, where).collect()]


def test_models_meet_quality_at_scale(spark):
    where = tables_dir("sf0.1")
    reg = jobs.salary_regression_model(spark, where).toPandas()
    assert reg["predicted_salary"].notna().all()
    ss_res = ((reg.salary_mid_annual - reg.predicted_salary) ** 2).sum()
    ss_tot = ((reg.salary_mid_annual - reg.salary_mid_annual.mean()) ** 2).sum()
    assert 1 - ss_res / ss_tot >= 0.5
    cat = jobs.category_imputation_model(spark, where).toPandas()
    hold = cat[cat.split == "holdout"]
    share = hold.actual_category.value_counts(normalize=True).iloc[0]
    assert (hold.actual_category == hold.predicted_category).mean() >= share + 0.15
    assert cat.predicted_category.notna().all()
    missing = tables.postings(spark, where).where(
        F.coalesce(F.trim("job_category"), F.lit("")) == ""
    ).count()
    assert (cat.split == "missing").sum() == missing


def test_topic_clusters_cover_every_row(spark):
    where = tables_dir("sf0.01")
    got = jobs.posting_topic_clusters(spark, where)
    assert got.count() == tables.postings(spark, where).count()
    assert got.where(F.size("topic_terms") == 0).count() == 0


def test_merge_laws(spark, folder):
    from hirescope.functions import parsing

    export = tables.postings(spark, folder)
    feed = tables.posting_updates(spark, folder)
    once = versions.merge_current(export, feed)
    twice = versions.merge_current(once, feed)
    assert_same_rows(twice.collect(), once.collect(), "feed applied twice")
    # A stale feed record (older than the exported version) never becomes current.
    stale = jobs.stale_updates(spark, folder).select("job_id", "posting_type", "update_time")
    current = once.select(
        "job_id", "posting_type", parsing.utc_timestamp19("posting_updated").alias("cur_time")
    )
    joined = stale.join(
        current,
        (stale["job_id"] == current["job_id"]) & stale["posting_type"].eqNullSafe(current["posting_type"]),
    )
    assert joined.where(F.col("cur_time") <= F.col("update_time")).count() == 0
    assert joined.count() == stale.count()
