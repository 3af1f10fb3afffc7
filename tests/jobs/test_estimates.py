"""Check that approximate aggregations and models stay within tolerance of the exact results."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from freshet.jobs.models.risk import job_cancellation_model, late_change_model
from freshet.jobs.periods.performance import approx_timeframe_customers
from freshet.jobs.reports.quality import approx_column_profile
from freshet.jobs.staged.insights import approx_change_age
from freshet.operators.logistic import add_probability
from freshet.sinks.models import load_model
from freshet.sinks.store import Store
from freshet.sql_files import load_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_row_multiset,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, statement",
    [
        (approx_column_profile, "exact_column_profile"),
        (approx_timeframe_customers, "exact_timeframe_customers"),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, job, statement):
    approx_counts = {row[:-1]: row[-1] for row in to_row_multiset(job(spark, data_dir))}
    exact_counts = {
        row[:-1]: row[-1]
        for row in to_row_multiset(run_sql(data_dir, load_sql(statement)))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_age_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    ages_by_tenant = defaultdict(list)
    for tenant, age in to_row_multiset(
        run_sql(data_dir, load_sql("change_ages"))
    ).elements():
        ages_by_tenant[tenant].append(age)
    summary_rows = approx_change_age(spark, data_dir).collect()
    assert sorted(row[:3] for row in summary_rows) == sorted(
        (tenant, len(ages), max(ages)) for tenant, ages in ages_by_tenant.items()
    )
    for tenant, count, _, *quantiles in summary_rows:
        ages = np.array(ages_by_tenant[tenant])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in ages
            assert (ages < value).sum() <= (probability + 0.01) * count
            assert (ages <= value).sum() >= (probability - 0.01) * count


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def best_log_loss(labels, categorical_feature, *numeric_features):
    """Fit a logistic regression with Newton's method and return its log loss."""
    features = np.column_stack(
        [pd.get_dummies(categorical_feature, dummy_na=True), *numeric_features]
    ).astype(float)
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        )
        weights += np.linalg.pinv(hessian) @ features.T @ (labels - probabilities)
    return log_loss(labels, probabilities)


def test_cancellation_model_reaches_optimal_log_loss(spark, data_dir):
    scored_df = job_cancellation_model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("cancel_probability"),
        data_dir,
        load_sql("cancellation_features"),
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.cancel_probability.between(0, 1, inclusive="neither").all()
    assert (
        scored_pdf.groupby(
            ["job_type", "lead_days"], dropna=False
        ).cancel_probability.nunique()
        == 1
    ).all()
    if len(train_pdf := scored_pdf[scored_pdf.is_training]):
        labels = (train_pdf.status == "Canceled").to_numpy()
        optimal_loss = best_log_loss(
            labels, train_pdf.job_type, np.log1p(train_pdf.lead_days)
        )
        assert log_loss(labels, train_pdf.cancel_probability) <= optimal_loss + 0.001


def test_late_change_model_reaches_optimal_log_loss(spark, data_dir):
    scored_df = late_change_model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("change_probability"), data_dir, load_sql("late_change_features")
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.change_probability.between(0, 1, inclusive="neither").all()
    if len(train_pdf := scored_pdf[scored_pdf.changed.notna()]):
        labels = train_pdf.changed.to_numpy(bool)
        optimal_loss = best_log_loss(
            labels, train_pdf.status, train_pdf.unpaid, np.log1p(train_pdf.age_days)
        )
        assert log_loss(labels, train_pdf.change_probability) <= optimal_loss + 0.001


def test_saved_model_reproduces_scores_and_beats_base_rate_on_holdout(
    spark, sample_dir, tmp_path
):
    scored_df = job_cancellation_model(spark, sample_dir, str(tmp_path))
    model = load_model(Store(spark, str(tmp_path)), "job_cancellation")
    assert_rows_equal(
        add_probability(
            scored_df.drop("cancel_probability"), model, "cancel_probability"
        ),
        scored_df,
    )
    finished_pdf = scored_df.where("status IN ('Completed', 'Canceled')").toPandas()
    labels = finished_pdf.status == "Canceled"
    is_holdout = ~finished_pdf.is_training
    base_rate = labels[finished_pdf.is_training].mean()
    assert log_loss(
        labels[is_holdout], finished_pdf.cancel_probability[is_holdout]
    ) < log_loss(labels[is_holdout], base_rate)
