import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

LOG_TABLES = [
    "text_lines", "colour_votes", "bank_transactions", "profile_updates", "purchases", "pos_invoices",
    "invoice_feed", "click_feed", "heartbeat_feed", "ratings", "txn_log",
]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from rivulet.session import build_session

    work = tempfile.mkdtemp(prefix="rivulet-tests-")
    s = build_session(
        "local[8]",
        app_name="rivulet-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{work}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root_small(request) -> str:
    """The small scale factor, and a copy with nulls, repeated rows and keys."""
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="session")
def duck(root_small):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root_small}/{t}.parquet')")
    yield con
    con.close()
