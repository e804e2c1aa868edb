"""Route feed entries to subscribers in batch or streaming queries.

Subscribers have the columns subscriber_id, feed ('changes' or 'statements') and watch_name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.operators.change_events import MESSAGE_ID_COLUMNS
from ferryline.operators.skew import skew_safe_join


def route_changes(entries_df: DataFrame, subscribers_df: DataFrame) -> DataFrame:
    """Return one row per entry and subscriber watching its ``actor``; a null actor matches all.

    Each subscriber gets two join keys: the watched user and a wildcard. This turns the "equal or
    null" condition into an equi-join, avoiding a cross join of entries and subscribers.
    """
    wildcard_key = F.lit("everyone")
    user_prefix = F.lit("user:")
    subscriptions_df = subscribers_df.filter("feed = 'changes'").select(
        "subscriber_id",
        F.explode(
            F.array(wildcard_key, F.concat(user_prefix, F.lower("watch_name")))
        ).alias("audience"),
    )
    keyed_df = entries_df.withColumn(
        "audience", F.coalesce(F.concat(user_prefix, "actor"), wildcard_key)
    )
    routed_df = skew_safe_join(
        keyed_df, subscriptions_df, ["audience"], MESSAGE_ID_COLUMNS, "inner"
    )
    return routed_df.select("subscriber_id", *entries_df.columns)


def route_statements(entries_df: DataFrame, subscribers_df: DataFrame) -> DataFrame:
    """Return one row per entry and subscriber watching its ``userhost`` (case-insensitive)."""
    subscriptions_df = subscribers_df.filter(
        "feed = 'statements' AND watch_name <> ''"
    ).select("subscriber_id", F.lower("watch_name").alias("audience"))
    keyed_df = entries_df.withColumn("audience", F.lower("userhost"))
    routed_df = skew_safe_join(
        keyed_df, subscriptions_df, ["audience"], entries_df.columns, "inner"
    )
    return routed_df.select("subscriber_id", *entries_df.columns)
