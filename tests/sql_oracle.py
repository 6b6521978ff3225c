"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

import datetime
import os

import duckdb

TABLES = ("cdc_records", "blob_files", "stored_blobs", "blob_store_files", "index_docs", "committed_offsets",
          "media_transfers")


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def compare(spark, tables_dir, df, sql):
    got = rows_of(df)
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want)
    assert got == want
