import decimal
import math
import os
import tempfile

import duckdb
import pytest

from tillsight.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
CORE_TABLES = ["customers", "products", "transactions", "behavioral_metrics", "segmentation_results"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("tillsight-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session


def folder(name: str) -> str:
    return f"{DATA_DIR}/{name}"


def duck(folder_path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CORE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder_path}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]
