"""Helpers to load test tables with pandas and build small DataFrames."""

from __future__ import annotations

import os

import pandas as pd

from rollcall.sources import schemas


def table_dir(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def pdf(root: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{table}.parquet"))


def frames_rows(root: str):
    df = pdf(root, "frames")
    return list(zip(df["seq"].tolist(), df["received_at"].tolist(), df["value"].tolist()))


def response_rows(root: str):
    df = pdf(root, "responses")
    return list(zip(df["response_seq"].tolist(), df["fetched_at"].tolist(), df["body"].tolist()))


def frames_df(spark, rows):
    """rows: (seq, received_at datetime, value)."""
    return spark.createDataFrame(rows, schemas.FRAMES)


def responses_df(spark, rows):
    """rows: (response_seq, fetched_at, request_ids, body)."""
    return spark.createDataFrame(rows, schemas.RESPONSES)


def write_tables(spark, root: str, tables: dict):
    """Write small DataFrames as ``<name>.parquet`` folders of a table set."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def utc_ts(x):
    """A tz-aware UTC pandas Timestamp from a naive (UTC) or aware value; None stays None."""
    if x is None:
        return None
    t = pd.Timestamp(x)
    return t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")


def table_rows(root: str, table: str) -> list[dict]:
    """Rows as Python values (ints stay ints, nulls are None)."""
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()
