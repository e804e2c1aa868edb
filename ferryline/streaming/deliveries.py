"""Streaming jobs that consume stored feeds and write each subscriber's deliveries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.operators.routing import route_changes, route_statements
from ferryline.operators.rows import create_report_df
from ferryline.sources.manifests import SHELF
from ferryline.streaming.runner import consume_table_commits
from ferryline.streaming.tables import FeedTable, JobTable, get_active_entries

_NUM_BUCKETS = 8


class DeliveryTable(JobTable):
    """The output of a routing job, bucketed and sorted by subscriber."""

    def read(self, subscriber_id: int | None = None) -> DataFrame:
        """Return all active deliveries, or one subscriber's by reading only their bucket."""
        if subscriber_id is None:
            df = super().read()
        else:
            bucket_df = self._on_shelves(
                lambda bucket: bucket == str(subscriber_id % _NUM_BUCKETS)
            )
            df = bucket_df.filter(bucket_df.subscriber_id == subscriber_id)
        return (
            get_active_entries(df, ["subscriber_id", "line_id"])
            if "change" in df.columns
            else df
        )

    def _shelved(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SHELF, F.pmod("subscriber_id", F.lit(_NUM_BUCKETS)))


def deliver_changes(
    feed: FeedTable,
    subscribers: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> DeliveryTable:
    """Deliver each change feed entry to its user's subscribers, or to all subscribers."""
    return _run_delivery_job(
        [feed],
        lambda entries: route_changes(entries, subscribers),
        folder,
        trigger_interval,
    )


def deliver_statements(
    log_feed: FeedTable,
    audit_feed: FeedTable,
    subscribers: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> DeliveryTable:
    """Deliver the statement feeds of both engines to the subscribers of each client host.

    When the log feed retracts a statement, its recipients receive it again with a ``change`` of -1.
    """
    sender_columns = ["userhost", "username", "action_name"]
    content_columns = ["sql_text", "error_text", "line_id", "batch_id", "change"]

    def route(log_lines: DataFrame, audit_calls: DataFrame) -> DataFrame:
        changes = log_lines.filter("change <> 0")
        logged = changes.selectExpr(
            "'postgresql' engine",
            "logged_at sent_at",
            *sender_columns,
            *content_columns
        )
        audited = audit_calls.selectExpr(
            "'oracle' engine",
            "audit_ts sent_at",
            *sender_columns,
            "full_sql sql_text",
            "1 AS change"
        )
        return route_statements(
            logged.unionByName(audited, allowMissingColumns=True), subscribers
        )

    return _run_delivery_job([log_feed, audit_feed], route, folder, trigger_interval)


def _run_delivery_job(
    feeds: Sequence[FeedTable],
    route: Callable[..., DataFrame],
    folder: str,
    trigger_interval: str | None,
) -> DeliveryTable:
    spark = feeds[0].spark
    schema = route(
        *[create_report_df(spark, [], feed.schema) for feed in feeds]
    ).schema.toNullable()
    deliveries = DeliveryTable(
        spark, folder, "deliveries", schema.toDDL(), sort_by=["subscriber_id"]
    )
    consume_table_commits(
        feeds,
        lambda *increments: deliveries.append(route(*increments)),
        folder,
        trigger_interval,
    )
    return deliveries
