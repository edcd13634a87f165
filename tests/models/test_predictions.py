"""Test classifier accuracy on held-out data and check for target leakage."""

import pytest

from tallyhouse.models import queries
from tallyhouse.sql_files import load_sql
from tests.models.population import generate_population
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_tables

# Per model: (minimum ROC AUC, maximum error of the mean predicted probability).
METRIC_THRESHOLDS = {
    "purchase_propensity": (0.68, 0.03),
    "user_churn_prediction": (0.72, 0.1),
    "detractor_prediction": (0.6, 0.1),
}


@pytest.fixture(scope="module")
def population_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("population"), generate_population())


@pytest.fixture(scope="module", params=METRIC_THRESHOLDS)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def predictions(spark, population_dir, name):
    return getattr(queries, name)(spark, population_dir)


def collect_predictions(predictions):
    """Collect labels and predicted probabilities to pandas, indexed by the first column."""
    pdf = predictions.toArrow().to_pandas()
    return (
        pdf.set_index(pdf.columns[0])
        .iloc[:, -2:]
        .set_axis(["outcome", "chance"], axis=1)
    )


def assert_accurate(predictions, name):
    pdf = collect_predictions(predictions)
    positives = pdf.outcome.sum()
    negatives = (~pdf.outcome).sum()
    rank_sum = pdf.chance.rank()[pdf.outcome].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    min_auc, max_calibration_error = METRIC_THRESHOLDS[name]
    assert pdf.chance.between(0, 1).all()
    assert auc >= min_auc
    assert abs(pdf.chance.mean() - pdf.outcome.mean()) <= max_calibration_error


def test_scores_every_held_out_row_with_true_label(predictions, population_dir, name):
    labels_df = predictions.drop(predictions.columns[-1])
    assert_matches_sql(labels_df, load_sql(f"{name}_outcomes"), population_dir)


def test_accuracy_on_synthetic_population(predictions, name):
    assert_accurate(predictions, name)


def test_accuracy_on_realistic_tables(spark, sample_dir, name):
    assert_accurate(getattr(queries, name)(spark, sample_dir), name)


def test_predictions_have_no_target_leakage(spark, tmp_path, predictions, name):
    # A user's last session or answer must not leak into earlier rows, so probabilities must not change.
    changed_dir = write_tables(tmp_path, generate_population(other_endings=True))
    before = collect_predictions(predictions)
    after = collect_predictions(getattr(queries, name)(spark, changed_dir)).loc[
        before.index
    ]
    assert (before.outcome != after.outcome).sum() > 50
    assert (before.chance - after.chance).abs().max() < 1e-6


def test_empty_input_returns_no_predictions(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).count() == 0
