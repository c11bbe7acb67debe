import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from delaylab.workspace import checkpoint
from tests import odd_tables

MAX_CONCURRENT_TEST_JOBS = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, to catch results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("delaylab-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a dataset large enough to train accurate models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def learnable_odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("learnable"),
        odd_tables.without_extreme_delays(odd_tables.build_tables()),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), {"flight_fields": odd_tables.dictionary()}
    )


@pytest.fixture(scope="module")
def started_jobs(request, spark):
    """Run the jobs for the module's selected tests concurrently, since a single job on small tables is mostly idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    job_params = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected_tests
    ]

    def run_job(job, data_dir):
        return checkpoint(job(spark, data_dir))

    pool = ThreadPoolExecutor(MAX_CONCURRENT_TEST_JOBS)
    yield {
        (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for job, tables in job_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job, tables):
    """Return the output of ``job`` for the data folder provided by the fixture named in ``tables``."""
    return started_jobs[job, tables].result()
