import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
SMALL = os.path.join(DATA_ROOT, "sf0.001")

TABLES = (
    "network_elements", "elements_prior", "circuits", "customers", "services", "trouble_tickets",
    "alarm_messages", "alarm_xml", "provisioning_events", "crm_accounts", "device_files", "file_manifest",
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ossmill-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ossmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(SF)
