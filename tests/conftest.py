import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from docferry.session import prepare

    builder = (SparkSession.builder.master("local[4]").appName("docferry-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="docferry-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def sf01():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    path = f"{DATA_DIR}/odd"
    if not os.path.isdir(path):
        pytest.skip("no table copy with odd rows")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="docferry-test-")


def landing_frame(spark, values, topic="cdc.t.rows", keys=None):
    """A small landing table built in the test from message values."""
    import datetime

    from docferry.sources.landing import RECORD_SCHEMA

    base = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        key = keys[i] if keys else None
        rows.append((key, raw, topic, 0, i, base + datetime.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
