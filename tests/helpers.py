import math

import duckdb
import pandas as pd


def rows(df):
    """Sorted plain tuples of a Spark DataFrame, NULLs as None."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duck_rows(sql, folder, tables=("change_feed", "ext_values", "ext_changes", "cdc_changes")):
    """Sorted tuples of a DuckDB statement over the landed tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    data = cur.fetchall()
    con.close()
    return sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r))


def normalize(values):
    """Compare timestamps by instant and floats by value."""
    out = []
    for r in values:
        row = []
        for v in r:
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if hasattr(v, "tzinfo") and hasattr(v, "timestamp") and v is not None:
                v = round(v.timestamp() * 1_000_000) if v.tzinfo is not None else v
            if isinstance(v, float) and math.isnan(v):
                v = None
            if isinstance(v, list):
                v = tuple(v)
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
