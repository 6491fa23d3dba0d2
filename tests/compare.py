"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("tracking", "plays", "players", "player_play", "games")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir_path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir_path, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sort_key(r):
    return tuple(
        (x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
        for x in r
    )


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    """Rows of a pandas frame as normalised tuples, sorted."""
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    out = [tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def spark_rows(df, digits: int = 6) -> tuple[list[str], list[tuple]]:
    collected = df.collect()
    data = [tuple(_norm(v, digits) for v in r) for r in collected]
    data = sorted(data, key=_sort_key)
    return df.columns, data


def assert_same(df, sql: str, data_dir_path: str, digits: int = 12) -> None:
    """Assert the Spark DataFrame equals the DuckDB result, ignoring row order."""
    con = duck(data_dir_path)
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    want = sorted(
        (tuple(_norm(v, digits) for v in r) for r in cursor.fetchall()),
        key=_sort_key,
    )
    cols, got = spark_rows(df, digits)
    assert names == cols, (names, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i}: got {g}, expected {w}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def sorted_rows(df, digits: int = 12) -> list[tuple]:
    """Collected rows as normalised tuples in a stable order (nulls allowed)."""
    return spark_rows(df, digits)[1]


def assert_same_rows(a, b) -> None:
    """Two DataFrames hold the same rows (order ignored, floats compared closely)."""
    left, right = sorted_rows(a), sorted_rows(b)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert _close(x, y), f"row {i}: {x} != {y}"
