import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["locations", "customers", "accounts", "agents", "devices", "transactions",
          "fraud_labels", "raw_transactions", "balance_log", "new_transactions"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="txnrisk-tests-")
    session = (SparkSession.builder.master("local[4]").appName("txnrisk-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.txnrisk.output.dir", os.path.join(scratch, "output"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
