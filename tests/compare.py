"""Compare two result frames as unordered sets of rows, with a tolerance on doubles."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", int(v.value // 1000))
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return ("ts", (v - datetime.date(1970, 1, 1)).days * 86_400_000_000)
    if hasattr(v, "item"):
        v = v.item()
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (
        list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    kidx = [cols.index(k) for k in key]

    def k(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in kidx))

    a.sort(key=k)
    e.sort(key=k)
    bad = []
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame with timestamps and dates as epoch microseconds, since
    readings may carry times past year 9999 that Python datetimes cannot hold."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append((F.unix_date(F.col(f.name)).cast("bigint") * F.lit(86_400_000_000))
                        .alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).toPandas()


def duck_rows(con, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL with timestamps and dates as epoch microseconds."""
    import pyarrow as pa
    import pyarrow.compute as pc

    tbl = con.execute(sql).to_arrow_table()
    cols = []
    for name, col in zip(tbl.column_names, tbl.columns):
        if pa.types.is_timestamp(col.type):
            col = pc.cast(col.cast(pa.timestamp("us", tz=col.type.tz)), pa.int64())
        elif pa.types.is_date(col.type):
            col = pc.multiply(pc.cast(col.cast(pa.date32()).cast(pa.int32()), pa.int64()),
                              86_400_000_000)
        cols.append(col)
    return pa.table(cols, names=tbl.column_names).to_pandas()
