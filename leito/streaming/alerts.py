"""Alerts for monthly files that haven't arrived by their due date.

A missing file sends no event, so the stream keeps a timer per state: it fires once the
newest arrivals of any state are past the date on which the awaited month was due. The
state kept is the awaited month and the months that came early, a few numbers per state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leito.functions.filenames import file_month, file_state, file_year, is_monthly_file
from leito.functions.measures import month_index

#: Days after the end of a month by which its file is due.
DUE_DAYS = 60
#: Days that a file may be listed after others that are newer than it.
DISORDER_DAYS = 7
ALERT_SCHEMA = "state string, month string, due date"


def _watcher(landed: dict[str, list[int]], first_month: int, due_days: int) -> Callable:
    """The function that keeps one state's awaited month and gives its alerts."""

    def due(month: int) -> datetime:
        return datetime((month + 1) // 12, (month + 1) % 12 + 1, 1, tzinfo=timezone.utc) + timedelta(days=due_days)

    def due_ms(month: int) -> int:
        return int(due(month).timestamp() * 1000)

    def watch(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        awaited, early = state.get if state.exists else (first_month, landed.get(key[0], []))
        present, late = set(early), []
        for rows in batches:
            present |= {int(m) for m, at in zip(rows["month"], rows["arrived"]) if m >= awaited and at < due_ms(int(m))}
        while awaited in present or due_ms(awaited) <= state.getCurrentWatermarkMs():
            if awaited not in present:
                late.append(awaited)
            awaited += 1
        state.update((awaited, sorted(m for m in present if m > awaited)))
        state.setTimeoutTimestamp(due_ms(awaited))
        months = [f"{m // 12}{m % 12 + 1:02d}" for m in late]
        yield pd.DataFrame({"state": [key[0]] * len(late), "month": months, "due": [due(m).date() for m in late]})

    return watch


def start_late_file_alerts(
    listing_stream: DataFrame,
    landed: dict[str, list[int]],
    output: str,
    checkpoint: str,
    first_month: int,
    due_days: int = DUE_DAYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append an alert (state, month, due) to ``output`` for each month that is late.

    Months are counted as in :func:`month_index`. Each state that has a file in the
    listing is watched from ``first_month`` on; months in ``landed`` have arrived. A
    file that comes after its due date doesn't take the alert back, so the alerts are
    the same however the files are spread over batches.
    """
    files = listing_stream.where(is_monthly_file("file_name") & file_month("file_name").between(1, 12)).select(
        F.upper(file_state("file_name")).alias("state"),
        month_index(file_year("file_name"), file_month("file_name")).alias("month"),
        F.unix_millis("modification_time").alias("arrived"),
        "modification_time",
    )
    alerts = (
        files.withWatermark("modification_time", f"{DISORDER_DAYS} days")
        .groupBy("state")
        .applyInPandasWithState(
            _watcher(landed, first_month, due_days), ALERT_SCHEMA, "awaited long, early array<long>", "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    writer = alerts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
