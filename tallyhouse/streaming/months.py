"""Keep a monthly summary in sync with the per-user state it is derived from."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.rows import null_safe_isin
from tallyhouse.warehouse import Table
from tallyhouse.warehouse.merge import merge_by_key, replace_where


def update_monthly_aggregates(
    updates: DataFrame,
    state: Table,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    summary: Table,
    summarize: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``updates`` into ``state`` by month and ``keys``, then re-aggregate those months.

    ``combine`` must return a row unchanged if it is the only one for its key.

    The summary is derived from the committed state, so that step is idempotent.
    """
    months = merge_by_key(
        state, updates, ["month", *keys], combine, "month", keeps_lone_rows=True
    )
    year_months = [month and month.removesuffix("-01") for month in months]
    summary_df = summarize(state.read().filter(null_safe_isin("month", months)))
    replace_where(summary, summary_df, null_safe_isin("year_month", year_months))
