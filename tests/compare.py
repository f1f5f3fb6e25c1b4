"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "t2m_cells", "t2m_slabs", "case_reports", "score_requests", "model_predictions",
    "iso_codes", "country_points", "country_centroids",
]


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    return v


def _sort_key(row, digits):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, digits)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_match(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6,
               digits: int = 4) -> tuple[bool, str]:
    """Compare two row multisets, floats within tolerance."""
    if len(actual) != len(expected):
        return False, f"row count {len(actual)} != {len(expected)}"
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=lambda r: _sort_key(r, digits))
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=lambda r: _sort_key(r, digits))
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return False, f"width differs at row {i}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
                continue
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                if x.replace(tzinfo=None) != y.replace(tzinfo=None):
                    return False, f"row {i} col {j}: {x!r} != {y!r}"
            elif x != y:
                return False, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(r) for r in con.execute(f"SELECT {cols} FROM ({sql})").fetchall()]
