"""Data quality audits of the three session tables, aggregated per session to avoid join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tallyhouse import scratch
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import zero_if_null, total
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.rows import all_not_null, union_by_name
from tallyhouse.plans.sessions import gross_revenue, net_revenue
from tallyhouse.sources.tables import PAYMENTS, SESSIONS, SESSION_TIMES

# Maps each table to the table in which its session ids are expected to appear.
_REFERENCED_TABLES = {
    SESSIONS.name: SESSION_TIMES.name,
    SESSION_TIMES.name: SESSIONS.name,
    PAYMENTS.name: SESSIONS.name,
}


def session_integrity_audit(
    sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per table with counts of issues that would distort a join on ``sessionid``.

    * ``null_id_rows`` have a null session id, and ``null_value_rows`` a null in any other column.
    * ``surplus_rows`` are exact duplicates beyond the first occurrence.
    * ``conflicting_ids`` have two or more distinct rows.
    * ``unmatched_rows`` have a session id that is missing from the referenced table.
    """
    tables = {
        SESSIONS.name: sessions,
        SESSION_TIMES.name: times,
        PAYMENTS.name: payments,
    }
    findings = array(*map(_audit_metrics, tables)).alias("findings")
    return _count_rows_per_session(tables).agg(findings).select(inline("findings"))


def find_stale_months(
    sessions: DataFrame,
    times: DataFrame,
    payments: DataFrame,
    previous_payments: DataFrame,
) -> DataFrame:
    """Return the months whose session facts need a refresh if built from ``previous_payments``.

    A session has changed if any of its payments has a different row count in the two snapshots.
    Each affected ``year_month`` has a ``changed_sessions`` count and the raw revenue deltas
    ``gross_change`` and ``net_change``. A month is included even if its deltas sum to zero.
    """
    signed_payments = union_by_name(
        payments.withColumn("surplus", lit(1)),
        previous_payments.withColumn("surplus", lit(-1)),
    )
    revenue_deltas = scratch.materialize(
        signed_payments.filter(all_not_null("sessionid"))
        .groupBy("sessionid", "refunded", "amount")
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
        .withColumn("amount", col("amount") * col("surplus"))
        .groupBy("sessionid")
        .agg(gross_revenue(), net_revenue())
    )

    def count_affected_rows(df: DataFrame, *keys: Column) -> DataFrame:
        # Few sessions change, so the semi join usually filters both large tables without a shuffle.
        affected = join_lookup(
            df, revenue_deltas.select("sessionid"), "sessionid", "semi"
        )
        return affected.groupBy("sessionid", *keys).count()

    fanout = col("count") * col("listings")
    return (
        count_affected_rows(times, month_label("ts").alias("year_month"))
        .join(count_affected_rows(sessions).toDF("sessionid", "listings"), "sessionid")
        .join(revenue_deltas, "sessionid")
        .groupBy("year_month")
        .agg(
            count("*").alias("changed_sessions"),
            F.sum(fanout * col("gross_revenue")).alias("gross_change"),
            F.sum(fanout * col("net_revenue")).alias("net_change"),
        )
    )


def _count_rows_per_session(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's ``NAME_rows``, ``NAME_incomplete`` and ``NAME_distinct`` per session."""
    tagged_dfs, count_exprs = [], []
    for table_index, (name, df) in enumerate(tables.items()):
        is_complete = all_not_null(*df.drop("sessionid").columns)
        tagged_dfs.append(
            df.withColumns({"table": lit(table_index), "complete": is_complete})
        )
        in_table = col("table") == table_index
        row_count = col("count")
        count_exprs += [
            total(when(in_table, row_count)).alias(f"{name}_rows"),
            total(when(in_table & ~col("complete"), row_count)).alias(
                f"{name}_incomplete"
            ),
            count_if(in_table).alias(f"{name}_distinct"),
        ]
    unioned = union_by_name(*tagged_dfs)
    distinct_rows = unioned.groupBy(*unioned.columns).count()
    return distinct_rows.groupBy("sessionid").agg(*count_exprs)


def _audit_metrics(name: str) -> Column:
    """Build a struct that aggregates the per-session counts into one table's audit metrics."""
    row_count = col(f"{name}_rows")
    distinct_count = col(f"{name}_distinct")
    has_id = all_not_null("sessionid")
    is_unmatched = has_id & (col(f"{_REFERENCED_TABLES[name]}_rows") == 0)
    return struct(
        lit(name).alias("table_name"),
        total(row_count).alias("total_rows"),
        total(when(~has_id, row_count)).alias("null_id_rows"),
        total(f"{name}_incomplete").alias("null_value_rows"),
        total(row_count - distinct_count).alias("surplus_rows"),
        count_if(has_id & (distinct_count > 1)).alias("conflicting_ids"),
        total(when(is_unmatched, row_count)).alias("unmatched_rows"),
    )


def revenue_reconciliation(
    sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile the channel summary's gross revenue with booked payments.

    Each payment is either dropped (missing refund flag, session, channel or timestamp), duplicated
    by join fan-out, or counted once. For each ``outcome``, returns the number of ``transactions``,
    their ``booked_amount``, and the ``reported_amount`` they contribute to the summary.
    """
    fanout = when(col("flagged"), col("channels") * col("times")).otherwise(0)
    outcome = (
        when(~col("flagged"), "no_refund_flag")
        .when(col("listings") == 0, "no_session")
        .when(col("channels") == 0, "no_channel")
        .when(col("times") == 0, "no_time")
        .when(fanout > 1, "multiplied")
        .otherwise("counted_once")
    )
    return (
        _payments_with_match_counts(sessions, times, payments)
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("amount").alias("booked_amount"),
            F.sum(col("amount") * fanout).alias("reported_amount"),
        )
    )


def _payments_with_match_counts(
    sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate payments by session and ``flagged`` (whether the refund flag is non-null).

    ``listings`` counts the session's rows in ``sessions``, ``channels`` counts those with a
    non-null channel, and ``times`` counts its non-null timestamps.
    """

    def aggregate_payments(has_refund_flag: bool) -> Column:
        amount = when(col("flagged") == has_refund_flag, zero_if_null("amount"))
        return struct(
            lit(has_refund_flag).alias("flagged"),
            count(amount).alias("transactions"),
            F.sum(amount).alias("amount"),
        )

    unioned = union_by_name(
        sessions.filter(all_not_null("sessionid")).withColumn(
            "labelled", all_not_null("channel")
        ),
        times.filter(all_not_null("sessionid")),
        payments.withColumn("flagged", all_not_null("refunded")),
    )
    per_session = unioned.groupBy("sessionid").agg(
        count("labelled").alias("listings"),
        count_if("labelled").alias("channels"),
        count("ts").alias("times"),
        array(aggregate_payments(True), aggregate_payments(False)).alias("booked"),
    )
    return per_session.select("*", inline("booked")).filter(col("transactions") > 0)
