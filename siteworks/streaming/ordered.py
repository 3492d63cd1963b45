"""Ordered per-key state machines, in batch and in Structured Streaming.

Some decisions depend on every earlier accepted event of the same key (seat admission, rate limits,
vote cooldowns, quotas). A *machine* defines ``initial()``, ``step(state, rows) -> (outputs, state)``
over a key's rows in order, and ``expires(state)``, the time from which the state says no more than
the initial one. The same machine runs

* in batch, as a sorted scan: range-partition by key, sort by (key, order) within partitions and
  ``mapInPandas`` over the sorted rows, holding only the current key's state; and
* in a stream, where rows wait in the key's state until the watermark passes them, so late rows take
  their place in order. They wait in chunks of bounded size, each an entry of its own, and are read
  back chunk by chunk.

Both give the same result whatever the micro-batch boundaries. Rows that still wait when a run ends
are judged by the batch form, starting from the streamed state (:func:`waiting_outcomes`).
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from siteworks.streaming.replay import EVENT_TIME

AT = "at_micros"
CHUNK_ROWS = 10_000


class Machine(Protocol):
    def initial(self) -> Any: ...

    def step(self, state: Any, rows: pd.DataFrame) -> tuple[pd.DataFrame, Any]: ...

    def expires(self, state: Any) -> int | None: ...


def _segments(batch: pd.DataFrame, keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Consecutive runs of equal keys in a sorted batch."""
    k = batch[keys].astype(object).where(batch[keys].notna(), None)
    change = (k != k.shift()).any(axis=1)
    ids = change.cumsum()
    for _, seg in batch.groupby(ids, sort=False):
        yield tuple(seg.iloc[0][c] for c in keys), seg


def sorted_scan(df: DataFrame, keys: list[str], order: list[str], machine: Machine, schema: str, state: str | None = None) -> DataFrame:
    """Run ``machine`` over each key's rows in ``order`` (batch form), from the pickled state in the column ``state`` if there is one."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, now = None, None
        for batch in batches:
            outs = []
            for key, seg in _segments(batch, keys):
                if key != current:
                    start = seg[state].iat[0] if state else None
                    current, now = key, machine.initial() if start is None else pickle.loads(start)
                out, now = machine.step(now, seg.reset_index(drop=True))
                outs.append(out)
            if outs:
                yield pd.concat(outs, ignore_index=True)

    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(scan, schema)


def pack_rows(rows: pd.DataFrame) -> bytes:
    return pickle.dumps({c: rows[c].to_numpy() for c in rows.columns})


def unpack_rows(data: bytes) -> pd.DataFrame:
    return pd.DataFrame(pickle.loads(data))


class OrderedKeys(StatefulProcessor):
    """Holds back each key's rows until the watermark has passed them, then takes ``machine`` through them in order.

    State of a key: the map ``waiting`` from (first time, last time, part) to a chunk of rows, and
    ``settled``, the machine's state after all rows up to the watermark. Rows that repeat ``order``
    are copies of one row and count once.
    """

    def __init__(self, machine: Machine, columns: list[str], order: list[str], output: list[str], chunk_rows: int = CHUNK_ROWS):
        self.machine, self.columns, self.order, self.output, self.chunk_rows = machine, columns, order, output, chunk_rows

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "first bigint, last bigint, part bigint", "rows binary")
        self.settled = handle.getValueState("settled", "machine binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for batch in rows:
            batch = batch.set_axis(self.columns, axis=1).drop(columns=EVENT_TIME).sort_values(AT)
            first = batch[AT].iat[0] if first is None else min(first, batch[AT].iat[0])
            for i in range(0, len(batch), self.chunk_rows):
                self._hold(batch[i:i + self.chunk_rows])
        if first is not None:
            self._wake(first)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        chunks = sorted(tuple(k) for k in self.waiting.keys())
        ready = [k for k in chunks if k[0] <= until]
        kept = self.settled.get() if self.settled.exists() else None
        state = self.machine.initial() if kept is None else pickle.loads(kept[0])
        rows = None
        for i, chunk in enumerate(ready):
            loaded = unpack_rows(self.waiting.getValue(chunk)[0])
            self.waiting.removeKey(chunk)
            rows = loaded if rows is None else pd.concat([rows, loaded], ignore_index=True)
            # Rows before the next chunk are complete.
            complete = rows[AT] < ready[i + 1][0] if i + 1 < len(ready) else rows[AT] <= until
            if complete.any():
                now = rows[complete].sort_values(self.order, kind="stable").drop_duplicates(self.order, ignore_index=True)
                out, state = self.machine.step(state, now)
                yield out[self.output]
                rows = rows[~complete]
        later = [k[0] for k in chunks if k[0] > until]
        if rows is not None and len(rows):
            self._hold(rows.sort_values(AT))
            later.append(int(rows[AT].min()))
        expires = self.machine.expires(state)
        if expires is not None and expires <= until:
            self.settled.clear()
        elif ready:
            self.settled.update((pickle.dumps(state),))
            if expires is not None:
                later.append(expires)
        if later:
            self._wake(min(later))

    def _hold(self, rows: pd.DataFrame) -> None:
        key = int(rows[AT].iat[0]), int(rows[AT].iat[-1]), uuid.uuid4().int >> 65
        self.waiting.updateValue(key, (pack_rows(rows),))

    def _wake(self, micros: int) -> None:
        """Have the key called as soon as the watermark has passed a time."""
        self.handle.registerTimer(-(-int(micros) // 1000))

    def close(self) -> None:
        pass


def stream_machine(stream: DataFrame, keys: list[str], order: list[str], machine: Machine, schema: str,
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Run ``machine`` per key over a stream with a watermark on its event time."""
    rows = stream.withColumn(AT, F.unix_micros(F.col(EVENT_TIME)))
    output = StructType.fromDDL(schema).names
    return rows.groupBy(*keys).transformWithStateInPandas(
        OrderedKeys(machine, rows.columns, order, output, chunk_rows), schema, "append", "eventTime")


def waiting_outcomes(spark: SparkSession, checkpoint: str, stream: DataFrame, keys: list[str], order: list[str],
                     machine: Machine, schema: str) -> DataFrame:
    """What ``machine`` says of the rows that wait in a stopped stream's state; they settle when later rows move the watermark."""
    def state(name: str) -> DataFrame:
        return spark.read.format("statestore").option("path", checkpoint).option("stateVarName", name).load()

    fields = StructType([f for f in stream.schema.fields if f.name != EVENT_TIME]).add("settled", "binary")
    chunks = state("waiting").select("key", F.col("user_map_value.rows").alias("rows")).join(
        state("settled").select("key", F.col("value.machine").alias("settled")), "key", "left")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, settled in zip(batch["rows"], batch["settled"]):
                yield unpack_rows(rows).drop(columns=AT).assign(settled=[settled] * len(unpack_rows(rows)))

    rows = chunks.select("rows", "settled").mapInPandas(unpack, fields).dropDuplicates([*keys, *order])
    return sorted_scan(rows, keys, order, machine, schema, state="settled")


def event_micros(series: pd.Series) -> pd.Series:
    """Epoch microseconds of a pandas datetime column (naive values are taken as given)."""
    s = pd.to_datetime(series)
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s.astype("datetime64[us]").astype("int64")
