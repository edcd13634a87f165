from datetime import datetime

import numpy as np
import pytest

from tallyhouse.models import queries, segments
from tallyhouse.sql_files import load_sql
from tests.models.population import generate_population
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.sessions import Session, create_resolved_sessions_df
from tests.support.tables import write_tables


@pytest.fixture
def population_dir(tmp_path):
    return write_tables(tmp_path, generate_population())


@pytest.mark.parametrize("folder", ["population_dir", "sample_dir"])
def test_assigns_all_users_to_five_compact_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.user_segments(spark, data_dir)
    assert_matches_sql(
        result.drop("segment"), load_sql("user_segments_measures"), data_dir
    )

    users = result.toArrow().to_pandas()
    features = np.log1p(users[["sessions", "net_revenue", "idle_days"]].clip(lower=0))
    features /= features.std()
    centroids = features.groupby(users.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("last_days", [[], [1], [1, 1, 1], [1, 2]])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, tmp_path, last_days):
    log = [
        Session(n, datetime(2024, 1, day), str(n), "search")
        for n, day in enumerate(last_days)
    ]
    result = segments.user_segments(
        create_resolved_sessions_df(spark, log), str(tmp_path / "model")
    )
    expected_features = [
        (n, 1, 0, max(last_days) - day) for n, day in enumerate(last_days)
    ]
    assert_rows_equal(result.drop("segment"), expected_features)
    assert_rows_equal(
        result.select("segment").distinct(), [(n,) for n in range(len(set(last_days)))]
    )
