"""Models and approximate reports against their stated quality bounds."""

from __future__ import annotations

import os

import pytest

from featurelake.plans import approx_jobs
from oracle import duckdb_rows


@pytest.fixture(scope="module")
def sf_large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_distinct_patients_estimate(spark, sf_mid):
    est = {r[0]: r[1] for r in approx_jobs.approx_distinct_patients_by_specialty(spark, sf_mid).collect()}
    _, exact = duckdb_rows(sf_mid, "SELECT coalesce(medical_specialty, 'Missing'), count(DISTINCT patient_nbr) "
                                   "FROM encounter_features GROUP BY 1")
    errors = sorted(abs(est[k] - v) / max(v, 1) for k, v in exact)
    assert len(est) == len(exact)
    assert errors[-1] <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_lab_percentile_rank_error(spark, sf_mid):
    got = {r[0]: r for r in approx_jobs.approx_lab_percentiles(spark, sf_mid).collect()}
    _, values = duckdb_rows(sf_mid, "SELECT admission_type_id, num_lab_procedures FROM encounter_features "
                                    "WHERE num_lab_procedures IS NOT NULL")
    groups = {}
    for g, v in values:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        for col, q in (("p50_labs", 0.5), ("p90_labs", 0.9)):
            share = sum(v <= got[g][col] for v in vs) / len(vs)
            below = sum(v < got[g][col] for v in vs) / len(vs)
            assert below - 0.01 <= q <= share + 0.01


def test_heavy_hitter_diagnoses(spark, sf_mid):
    got = {r[0]: r[1] for r in approx_jobs.approx_top_primary_diagnoses(spark, sf_mid).collect()}
    _, exact = duckdb_rows(sf_mid, "SELECT diag_1, count(*) FROM encounter_features WHERE diag_1 IS NOT NULL GROUP BY 1")
    truth = dict(exact)
    n = sum(truth.values())
    assert {k for k, c in truth.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert truth[k] >= 0.005 * n and abs(est - truth[k]) <= 0.001 * n


def test_sample_rates_are_reproducible(spark, sf_mid):
    a = sorted(tuple(r) for r in approx_jobs.approx_readmission_rate_by_diagnosis(spark, sf_mid).collect())
    b = sorted(tuple(r) for r in approx_jobs.approx_readmission_rate_by_diagnosis(spark, sf_mid).collect())
    assert a == b and all(0 <= r[2] <= 1 for r in a)
