"""User-supplied logic, run as Arrow-batched pandas code inside Spark tasks.

* ``map_rows``     - a one-to-one function on pandas Series (a pandas UDF);
* ``flat_map_rows`` - a one-to-many function on pandas DataFrames
  (``mapInPandas``); a window is just another column;
* ``combine_rows`` - a mergeable aggregate (``CombineFn``) per group or
  window.  On tables, partial accumulators are built per input partition
  and merged per group, so a hot group only ever merges one accumulator
  per partition.  On streams, the accumulator is the group's state.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.operators.windows import seconds


def map_rows(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a Series -> Series function as a vectorised column function."""
    return F.pandas_udf(fn, return_type)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Apply a DataFrame -> DataFrame function (any number of rows out) to every batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


class CombineFn:
    """A mergeable aggregate: accumulate batches, merge accumulators, read the result.

    ``add_input`` receives a pandas DataFrame of rows (not one row), so the
    work per call is vectorised.  Accumulators must be picklable.
    """

    def create_accumulator(self):
        raise NotImplementedError

    def add_input(self, accumulator, rows: pd.DataFrame):
        raise NotImplementedError

    def merge_accumulators(self, accumulators: list):
        raise NotImplementedError

    def extract_output(self, accumulator) -> dict:
        raise NotImplementedError


def combine_rows(df: DataFrame, fn: CombineFn, keys: list[str], output_schema: str,
                 timeout_col: str | None = None) -> DataFrame:
    """Run ``fn`` per group of ``keys``; the output has the keys plus ``output_schema``.

    Table input: partial accumulators per (partition, group) are built with
    ``mapInPandas`` and merged per group with ``applyInPandas``.
    Stream input: one accumulator per group is kept as state and every
    micro-batch emits the group's updated result (update mode); with
    ``timeout_col`` (an event-time end, such as a window end) the state is
    dropped once the watermark passes it.
    """
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in df.schema.fields if f.name in keys)
    out_schema = f"{key_schema}, {output_schema}"
    if df.isStreaming:
        return _combine_stream(df, fn, keys, out_schema, timeout_col)

    partial_schema = f"{key_schema}, acc binary"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for key, rows in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                acc = accs.get(key)
                accs[key] = fn.add_input(fn.create_accumulator() if acc is None else acc, rows)
        if accs:
            records = [(*k, pickle.dumps(a)) for k, a in accs.items()]
            yield pd.DataFrame.from_records(records, columns=[*keys, "acc"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = fn.merge_accumulators([pickle.loads(b) for b in pdf["acc"]])
        out = {k: pdf[k].iloc[0] for k in keys}
        out.update(fn.extract_output(acc))
        return pd.DataFrame([out])

    return (df.mapInPandas(partials, partial_schema)
            .groupBy(*keys).applyInPandas(merge, out_schema))


def _combine_stream(df: DataFrame, fn: CombineFn, keys: list[str], out_schema: str,
                    timeout_col: str | None) -> DataFrame:
    def update(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        acc = pickle.loads(state.get[0]) if state.exists else fn.create_accumulator()
        for rows in batches:
            acc = fn.add_input(acc, rows)
        state.update((pickle.dumps(acc),))
        if timeout_col is not None:
            end_ms = int(pd.Timestamp(key[keys.index(timeout_col)]).value // 1_000_000)
            state.setTimeoutTimestamp(max(end_ms, state.getCurrentWatermarkMs() + 1))
        out = dict(zip(keys, key))
        out.update(fn.extract_output(acc))
        yield pd.DataFrame([out])

    timeout = (GroupStateTimeout.EventTimeTimeout if timeout_col is not None
               else GroupStateTimeout.NoTimeout)
    return df.groupBy(*keys).applyInPandasWithState(update, out_schema, "acc binary", "update",
                                                    timeout)


def windowed_combine(df: DataFrame, time_col: str, duration: int | str, fn: CombineFn,
                     output_schema: str, lateness: int | str | None = None) -> DataFrame:
    """``combine_rows`` per tumbling window of ``time_col``, batch or stream."""
    streaming = df.isStreaming
    if streaming and lateness is not None:
        df = df.withWatermark(time_col, seconds(lateness))
    win = F.window(time_col, seconds(duration))
    others = [c for c in df.columns if c != time_col]
    # A stream keeps its event-time column, which carries the watermark.
    kept = [time_col] if streaming else []
    staged = df.select(*kept, win.start.alias("window_start"), win.end.alias("window_end"),
                       *others)
    return combine_rows(staged, fn, ["window_start", "window_end"], output_schema,
                        timeout_col="window_end" if streaming else None)
