"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile
import uuid

import duckdb
import pytest

from usagelens.session import local_session

TABLES = ("usage_reports", "log_lines", "topic_messages", "daily_usage_store")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="usagelens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request):
    """A folder of test tables: the smallest scale and the small copy with odd rows."""
    return os.path.join(data_root(), request.param)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same(df, sql: str, folder: str, scratch: str, projection: str = "*") -> int:
    """The Spark result equals the SQL result as a multiset of rows; returns the row count.

    The Spark rows go through parquet into DuckDB, so large results compare quickly and
    nested values compare by DuckDB's own equality. ``projection`` can normalise both sides,
    e.g. to turn maps into sorted lists of entries.
    """
    out = f"{scratch}/cmp-{uuid.uuid4().hex}"
    df.write.parquet(out)
    con = duck(folder)
    con.execute(f"CREATE VIEW got AS SELECT {projection} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW want AS SELECT {projection} FROM ({sql})")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert got_cols == want_cols
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    differ = con.execute("""
        WITH g AS (SELECT hash(x) AS h, count(*) AS c FROM got x GROUP BY 1),
             w AS (SELECT hash(x) AS h, count(*) AS c FROM want x GROUP BY 1)
        SELECT count(*) FROM g FULL JOIN w USING (h) WHERE g.c IS DISTINCT FROM w.c
        """).fetchall()[0][0]
    if differ:
        extra = con.execute("SELECT * FROM got EXCEPT ALL SELECT * FROM want LIMIT 5").fetchall()
        missing = con.execute("SELECT * FROM want EXCEPT ALL SELECT * FROM got LIMIT 5").fetchall()
        raise AssertionError(f"{n_got} rows vs {n_want}; extra {extra}; missing {missing}")
    assert n_got == n_want
    return n_got
