import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from hailgrid import build_session
from tests.support import rows

# Far from UTC, to expose any dependency on the system time zone.
MACHINE_ZONE = "Asia/Kathmandu"

# Four cores, with one retry per failed task to mimic a cluster.
MASTER = "local[4,2]"

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = MACHINE_ZONE
    time.tzset()
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        MASTER,
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def one_row_tables(tmp_path_factory):
    return rows.write_tables(
        tmp_path_factory.mktemp("one-row"), **rows.make_minimal_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return rows.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a helper that submits `task(name)` per selected test case and returns futures by name.

    Query planning dominates the runtime on small tables, so several queries run concurrently.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(test_func, task):
        cases = (item for item in request.session.items if item.function is test_func)
        names = dict.fromkeys(case.callspec.params["name"] for case in cases)
        return {name: pool.submit(task, name) for name in names}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
