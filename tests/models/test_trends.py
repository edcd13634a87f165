import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallyhouse.models.trends import (
    channel_traffic_forecast,
    apply_bias_correction,
    fit_forecast_bias,
)
from tallyhouse.sources.tables import RESPONSES
from tests.support.awkward import make_forecast_body
from tests.support.compare import assert_rows_equal
from tests.support.sessions import Session, create_session_dfs, make_session_rows
from tests.support.tables import create_df

START_DATE = date(2024, 1, 3)


def at(day):
    return datetime(2024, 1, 3, 1) + timedelta(days=day)


def test_traffic_forecast_matches_least_squares_with_missing_days_zero_filled(spark):
    rng = random.Random(0)
    daily_users = [rng.choice([0, rng.randrange(40 - day)]) for day in range(38)]
    log = [
        Session(user, at(day), f"{day}/{user}/{repeat}", "search")
        for day, count in enumerate(daily_users)
        for user in range(count)
        for repeat in range(2)
    ]
    sessions, times, _ = create_session_dfs(spark, make_session_rows(log))
    design_matrix = np.array(
        [[day, *(day % 7 == np.arange(7))] for day in range(38 + 28)]
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:38], daily_users)[0]
    expected = [
        ("search", at(day).date(), max(float(fitted[day]), 0.0))
        for day in range(38, 66)
    ]
    assert_rows_equal(
        channel_traffic_forecast(sessions, times, START_DATE, at(37).date()), expected
    )


def test_traffic_forecast_rejects_single_week_of_history(spark):
    sessions, times, _ = create_session_dfs(spark)
    with pytest.raises(ValueError):
        channel_traffic_forecast(sessions, times, START_DATE, at(6).date())


def test_fits_and_corrects_linear_forecast_bias(spark):
    # The actual temperature is always 10; forecasts are biased by +1 degree plus 0.5 per lead day.
    temps = [10, *(11 + lead / 2 for lead in range(1, 7))]
    rows = [
        (day, 1, at(day), make_forecast_body(at(day).date(), temps)) for day in range(4)
    ]
    responses = create_df(spark, RESPONSES, rows)
    bias = fit_forecast_bias(responses)
    assert_rows_equal(bias, [(1, 6, 1.0, 0.5)])
    assert_rows_equal(
        apply_bias_correction(responses, bias).select("corrected_day_temp"),
        [(10.0,)] * 7,
    )
