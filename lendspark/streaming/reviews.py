"""Alerts for applications that wait too long for a decision after manual review began."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lendspark.streaming.sinks import drain, state_on_disk

FINAL_DECISIONS = ["approved", "rejected"]
# The watermark stays this far behind the latest event, so that events of the same second in the next micro-batch are not late.
DELAY_SEC = 1
# Applications are dealt into so many parts by a hash of their id. A checkpoint is only valid for the number it began with.
PARTS = 1024


def overdue_reviews_to_parquet(clean: DataFrame, output: str, checkpoint: str, hours: int = 72) -> StreamingQuery:
    """Append one alert per application in manual review for `hours` without an approval or rejection.

    `clean` streams cleaned applications in order of event_timestamp; rows without it or application_id
    are ignored. The wait starts with an application's first manual review. An alert comes once the stream has
    passed its due time, and a later decision does not withdraw it. The state keeps the start of each application's
    review for good, so that a repeated record opens no second wait; it lies in RocksDB. Applications of one part
    share a state and are followed together, since a call for each would cost far more than its few rows.
    """
    wait = hours * 3600

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, since, settled = state.get if state.exists else ([], [], [])
        waits = pd.DataFrame({"since": pd.Series(since, ids, "int64"), "settled": pd.Series(settled, ids, "bool")})
        if not state.hasTimedOut:
            rows = pd.concat(batches, ignore_index=True)
            closed = waits.index[waits["settled"]]
            reviews = rows[(rows["decision_status"] == "manual_review") & ~rows["application_id"].isin(closed)]
            starts = pd.concat([waits["since"], reviews.set_index("application_id")["at"]])
            waits = starts.groupby(level=0).min().to_frame("since")
            decided = rows[rows["decision_status"].isin(FINAL_DECISIONS)].join(waits, "application_id", "inner")
            in_time = decided[(decided["at"] > decided["since"]) & (decided["at"] <= decided["since"] + wait)]
            waits["settled"] = waits.index.isin(closed) | waits.index.isin(in_time["application_id"])
        if waits.empty:
            return
        alarms = (waits["since"] + wait - DELAY_SEC) * 1000
        overdue = ~waits["settled"] & (alarms < state.getCurrentWatermarkMs())
        waits["settled"] |= overdue
        state.update((waits.index.tolist(), waits["since"].tolist(), waits["settled"].tolist()))
        if not waits["settled"].all():
            state.setTimeoutTimestamp(int(alarms[~waits["settled"]].min()))
        if overdue.any():
            yield pd.DataFrame({"application_id": waits.index[overdue], "since": waits["since"][overdue].to_numpy()})

    events = (clean.where("application_id is not null and event_timestamp is not null")
              .withWatermark("event_timestamp", f"{DELAY_SEC} seconds")
              .select(F.pmod(F.xxhash64("application_id"), F.lit(PARTS)).alias("part"), "application_id", "event_timestamp",
                      F.unix_seconds("event_timestamp").alias("at"), "decision_status"))
    alerts = events.groupBy("part").applyInPandasWithState(
        follow, "application_id string, since long", "ids array<string>, since array<long>, settled array<boolean>", "append",
        GroupStateTimeout.EventTimeTimeout)
    writer = (alerts.select("application_id", F.timestamp_seconds("since").alias("waiting_since"),
                            F.timestamp_seconds(F.col("since") + wait).alias("due_at"))
              .writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", checkpoint))
    with state_on_disk(clean.sparkSession):
        return drain(writer)
