"""Approximate reports against exact answers, and sector suggestion by held-out accuracy.

The tiny titles in the brute-force check are made up for the test.
"""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantlens import jobs
from grantlens.functions.filters import Filter
from grantlens.operators import approx, catalog, reports, sectors

from .helpers import fact_rows


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return jobs.warehouse(spark, small_dir)


@pytest.mark.parametrize("f", [Filter(), Filter(climate=True, metric="commitments"),
                               Filter(organizations=("nobody",))])
def test_approx_summary_within_bounds(wh, f):
    exact = reports.summary_kpis(wh.fact, wh.projects, f).first().asDict()
    est = approx.approx_summary_kpis(wh.fact, wh.projects, f).first().asDict()
    for c in ("donor_count", "recipient_count", "sector_count"):
        assert abs(est[c] - exact[c]) <= round(0.05 * exact[c])
    for c in ("total_amount", "project_count", "sector_row_count", "deduped_project_count",
              "summed_project_count", "metric"):
        assert est[c] == exact[c]


def test_percentile_rank_error(wh):
    out = approx.project_amount_percentiles(wh.fact, wh.projects, Filter()).collect()
    values = sorted(r[0] for r in wh.projects.select("usd_disbursements_project_est").collect())
    n = len(values)
    assert [r.percentile for r in out] == approx.PERCENTILES
    for r in out:
        assert r.projects == n
        positions = [i + 1 for i, v in enumerate(values) if v == r.amount]
        assert any(abs(p - r.percentile * n) <= 0.01 * n + 1e-9 for p in positions)


def test_no_percentiles_without_matches(wh):
    f = Filter(organizations=("nobody",))
    assert approx.project_amount_percentiles(wh.fact, wh.projects, f).count() == 0


def test_frequent_facet_values(wh):
    got = {(r.facet, r.value): r.est_count for r in catalog.approx_facet_counts(wh.fact).collect()}
    exact = catalog._facet_values(wh.fact).groupBy("facet", "value").count().collect()
    totals = Counter()
    for r in exact:
        totals[r.facet] += r["count"]
    for r in exact:
        share = r["count"] / totals[r.facet]
        if share >= 0.01:
            assert (r.facet, r.value) in got
        if (r.facet, r.value) in got:
            assert abs(got[(r.facet, r.value)] - r["count"]) <= 0.001 * totals[r.facet]


def test_naive_bayes_matches_brute_force(spark):
    rows = [
        (1, "clinic vaccines clinic", None, "Health"),
        (2, "school books", None, "Education"),
        (3, "school clinic", None, "Education"),
        (4, "seeds irrigation", None, "Agriculture"),
        (5, "vaccines", "clinic nurses", "Health"),
        (6, "clinic school seeds", None, None),
        (7, "unknownword", None, ""),
        (8, None, None, None),
    ]
    fact = fact_rows(spark, [dict(activity_sector_id=i, project_key=f"p{i}",
                                  grant_recipient_project_title=t, project_description=d,
                                  sector_description=s) for i, t, d, s in rows])
    got = {r.activity_sector_id: r.suggested_sector for r in sectors.suggest_sectors(fact).collect()}

    labelled = [r for r in rows if r[3]]
    docs = {i: [w for w in " ".join(x for x in (t, d) if x).lower().split() if len(w) >= 2]
            for i, t, d, _ in rows}
    counts = {s: Counter() for s in {r[3] for r in labelled}}
    for i, _, _, s in labelled:
        counts[s].update(docs[i])
    vocab = {w for c in counts.values() for w in c}
    prior = Counter(r[3] for r in labelled)

    def best(words):
        scores = {}
        for s, c in counts.items():
            total = sum(c.values())
            scores[s] = math.log(prior[s] / len(labelled)) + sum(
                math.log((c[w] + 1) / (total + len(vocab))) for w in words)
        top = max(scores.values())
        return max(s for s, v in scores.items() if abs(v - top) < 1e-9)

    assert got == {i: best(docs[i]) for i in (6, 7, 8)}


def test_training_shuffles_only_word_totals(spark, small_dir):
    fact = jobs.warehouse(spark, small_dir).fact
    plan = sectors.word_counts(fact.where(sectors.has_sector(fact)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert "activity_sector_id" not in plan.split("ReadSchema")[-1]


def test_sector_suggestions_beat_majority_on_held_out_rows(spark, small_dir):
    fact = jobs.warehouse(spark, small_dir).fact
    labelled = fact.where(sectors.has_sector(fact))
    held = F.pmod(F.xxhash64("activity_sector_id"), F.lit(5)) == 0
    train, test = labelled.where(~held), labelled.where(held)
    weights, per_sector = sectors.train(train)
    pred = sectors.predict(test, weights, per_sector).join(
        test.select("activity_sector_id", "sector_description"), "activity_sector_id")
    n = pred.count()
    accuracy = pred.where(F.col("suggested_sector") == F.col("sector_description")).count() / n
    majority = max(r["count"] for r in train.groupBy("sector_description").count().collect())
    baseline = majority / train.count()
    assert n > 50 and accuracy > baseline + 0.05
