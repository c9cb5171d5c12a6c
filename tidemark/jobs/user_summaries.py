"""Store per-minute user sketches and roll them up to estimate distinct users over longer periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import DAY_S, HALF_HOUR_S, MINUTE_S, floor_timestamp
from tidemark.functions.sketches import estimate_distinct_users, user_sketch
from tidemark.settings import OptionError
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import SnapshotTable


class UserSummaries:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(
            Folder(spark, path),
            "minute_start timestamp, event_count long, sketch binary",
        )

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild event counts and user sketches per minute of event time, skipping rows with a null user or time."""
        self.table.replace(
            events.dropna(subset=["user_id", "event_time"])
            .groupBy(floor_timestamp("event_time", MINUTE_S).alias("minute_start"))
            .agg(count("*").alias("event_count"), user_sketch())
        )

    def estimates(
        self, periods_s: Sequence[int] = (MINUTE_S, HALF_HOUR_S, DAY_S)
    ) -> DataFrame:
        """Roll up the stored summaries into event counts and approximate distinct users for each period length."""
        if any(period < MINUTE_S or period % MINUTE_S for period in periods_s):
            raise OptionError(f"periods must be whole minutes: {periods_s}")
        periods = (
            {
                "period_s": lit(period).cast("long"),
                "period_start": floor_timestamp("minute_start", period),
            }
            for period in periods_s
        )
        return (
            self.table.read()
            .select("*", explode_variants(*periods))
            .groupBy("period_s", "period_start")
            .agg(F.sum("event_count").alias("event_count"), estimate_distinct_users())
        )
