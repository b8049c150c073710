import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="cellpulse-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.local.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest table folder."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="cellpulse-case-", dir="/tmp")


@pytest.fixture(scope="session")
def odd_single_earliest(odd):
    """The odd tables with one row left wherever a record_id's earliest rows differ.

    Products of first arrivals may keep any of a record_id's earliest rows, so
    they are compared exactly only where that row is unique up to copies.
    """
    import duckdb

    folder = tempfile.mkdtemp(prefix="cellpulse-odd-", dir="/tmp")
    con = duckdb.connect()
    for table in ("cell_sites", "threshold_overrides"):
        con.execute(f"COPY (SELECT * FROM read_parquet('{odd}/{table}.parquet')) TO '{folder}/{table}.parquet' (FORMAT parquet)")
    con.execute(
        f"""
        COPY (
          SELECT * EXCLUDE (_earliest, _rank)
          FROM (SELECT *,
                       arrival_time = min(arrival_time) OVER (PARTITION BY record_id) AS _earliest,
                       row_number() OVER (PARTITION BY record_id, arrival_time ORDER BY to_json(r)) AS _rank
                FROM read_parquet('{odd}/signal_readings.parquet') r)
          WHERE NOT _earliest OR _rank = 1
        ) TO '{folder}/signal_readings.parquet' (FORMAT parquet)
        """
    )
    return folder
