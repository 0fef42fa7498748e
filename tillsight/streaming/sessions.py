"""Streaming sessionization of purchases per merchant and city."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.dates import month_start
from tillsight.operators.sessions import merge_partial_sessions, build_partial_sessions
from tillsight.plans.cleaning.purchases import filter_not_null
from tillsight.sources.stored_table import LoadId, StoredTable
from tillsight.streaming.job import STREAM_LAYERS, StreamingJob

SESSION_KEY_COLUMNS = ("merchant_id", "city_id")


class MerchantSessionsJob(StreamingJob):
    """Groups purchases into sessions per merchant and city, with a maximum inactivity gap of ``max_pause``.

    A late purchase can extend a session or merge two. Sessions are partitioned by month so that a batch never
    rewrites months it has no rows for. Sessions that cross a month boundary are merged on read.
    """

    SCHEMA = """
        merchant_id string, city_id int, session_start timestamp_ntz, session_end timestamp_ntz,
        transactions bigint, revenue decimal(28,2)
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_pause: dt.timedelta = dt.timedelta(hours=4),
    ):
        super().__init__(spark, path)
        self.max_pause = max_pause
        self.sessions = StoredTable(
            spark,
            f"{path}/sessions",
            self.SCHEMA,
            partition=month_start("session_start"),
            combine=self._merge_within_months,
            max_layers=STREAM_LAYERS,
            rebalance=False,
        )

    def apply(self, load_id: LoadId, batch_df: DataFrame) -> None:
        self.sessions.merge(
            load_id,
            build_partial_sessions(
                filter_not_null(batch_df, *SESSION_KEY_COLUMNS, "purchase_date"),
                SESSION_KEY_COLUMNS,
                self.max_pause,
            ),
        )

    def result(self) -> DataFrame:
        # Skip the combine step: merging across months also merges the layers within each month.
        return merge_partial_sessions(
            self.sessions.read(combined=False), SESSION_KEY_COLUMNS, self.max_pause
        )

    def _merge_within_months(self, partial_sessions_df: DataFrame) -> DataFrame:
        with_month_df = partial_sessions_df.withColumn(
            "month", month_start("session_start")
        )
        return merge_partial_sessions(
            with_month_df, [*SESSION_KEY_COLUMNS, "month"], self.max_pause
        )
