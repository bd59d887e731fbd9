"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
import os

import duckdb
import pandas as pd

TABLES = ["playlist_snapshots", "audio_features", "audio_analysis", "albums",
          "watched_playlists", "run_requests", "signups", "login_attempts"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("",)
        return ("f", round(v, 6))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple((k, _norm(x)) for k, x in sorted(v.items())))
    if isinstance(v, pd.Timestamp):
        return ("t", v.tz_localize(None).value if v.tzinfo else v.value)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("t", pd.Timestamp(v).value)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()], columns=sdf.columns)


def assert_same(sdf, sql: str, root: str, con: duckdb.DuckDBPyConnection | None = None) -> int:
    """Spark rows equal the statement's rows, as multisets; returns the row count.

    The statement sees the landed tables under ``root``, or what ``con`` holds.
    """
    got = spark_rows(sdf)
    want = (con or duck(root)).sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    if g != w:
        gc, wc = Counter(g), Counter(w)
        missing = list((wc - gc).elements())[:3]
        extra = list((gc - wc).elements())[:3]
        raise AssertionError(f"{len(g)} rows vs {len(w)}; missing {missing}; extra {extra}")
    return len(g)
