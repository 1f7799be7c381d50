"""Test document quality metrics against reference SQL, and host filtering on synthetic hosts."""

from pathlib import Path

import numpy as np
import pytest

from slicewright.llm import quality, queries
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import edge_case_rows, documents, generate_prose

MEASURES_SQL = (
    Path(quality.__file__).with_name("sql") / "document_measures.sql"
).read_text()
BASE_COLUMNS = ["doc_id", *quality.METRIC_COLUMNS, "base_failed"]


def test_quality_verdicts_query_matches_sql(spark, sample_tables):
    result = queries.quality_verdicts(spark, sample_tables).toArrow()
    assert_matches_sql(result.select(BASE_COLUMNS), MEASURES_SQL, sample_tables)
    assert result["kept"].to_pylist() == [
        not failed for failed in result["base_failed"].to_pylist()
    ]


def test_edge_cases_match_sql(spark, tmp_path):
    half_repeated = (
        f"{generate_prose(1, 15)} {generate_prose(2, 30)} {generate_prose(1, 15)}"
    )
    rows = edge_case_rows(
        generate_prose(1, 49),
        generate_prose(1, 50),
        half_repeated,
        "a a a",
        "a a a a",
        generate_prose(3, 3000),
    )
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        quality.assess_quality(docs).select(BASE_COLUMNS), MEASURES_SQL, str(tmp_path)
    )


def test_rejects_high_failure_rate_host_only_with_sufficient_samples(
    spark, either_scale
):
    host_counts = {f"https://site{n}.example/": (38, 2) for n in range(30)}
    host_counts |= {
        "http://www.Spam.example:80/a": (3, 25),
        "spam.example": (2, 20),
        "small.example": (1, 2),
        None: (1, 9),
    }
    cases = [
        (host, ok)
        for host, (n_passed, n_failed) in host_counts.items()
        for ok in [True] * n_passed + [False] * n_failed
    ]
    docs = documents(
        spark,
        [
            (i, generate_prose(i, 60 if ok else 5), host)
            for i, (host, ok) in enumerate(cases)
        ],
    )
    expected_ids = [
        i
        for i, (host, ok) in enumerate(cases)
        if ok and "spam" not in (host or "").lower()
    ]
    assert_rows(
        quality.drop_low_quality(docs),
        [row for row in collect_rows(docs) if row[0] in expected_ids],
    )


def test_fit_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 18, len(sizes)))
    sums = sizes.sum(), failures.sum(), (sizes**2).sum(), (failures**2 / sizes).sum()
    assert quality.fit_beta_prior(len(sizes), *sums) == pytest.approx((2, 18), rel=0.1)


@pytest.mark.parametrize(
    "texts, kept", [([], 0), (["short"] * 3, 0), ([generate_prose(1, 60)] * 3, 3)]
)
def test_handles_empty_input_and_single_host_with_zero_variance(spark, texts, kept):
    assert (
        quality.drop_low_quality(
            documents(spark, [(1, text, "only") for text in texts])
        ).count()
        == kept
    )


def test_handles_missing_source_column_and_very_long_text(spark):
    rows = [(1, generate_prose(1, 400_000)), (2, "too short")]
    assert_rows(
        quality.drop_low_quality(documents(spark, rows).select("doc_id", "text")),
        rows[:1],
    )
