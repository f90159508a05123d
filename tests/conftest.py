import os

import pytest
from gaugeline.operators import append, records
from gaugeline.session import build_session
from gaugeline.sources.parquet_store import ParquetStore
from gaugeline.workspace import scratch_scope
from tests.support.awkward import generate_edge_case_tables
from tests.support.deliveries import CATALOG
from tests.support.tables import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset and daylight saving time, to catch time zone dependencies.

    Failed tasks are retried once to mimic a cluster.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising JIT compiler or a concurrent garbage collector.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original.items():
        spark.conf.set(key, value)


@pytest.fixture(autouse=True)
def execution_mode(request, settings):
    """Disable code generation, which halves the run time of queries on a handful of rows.

    Tests that use the sample tables or are marked `compiled` keep codegen enabled, as in production.
    """
    parameters = (
        request.node.callspec.params if hasattr(request.node, "callspec") else {}
    )
    sample_fixtures = {"sample_dir", "small_dir"} & {
        *request.fixturenames,
        parameters.get("data_dir"),
    }
    if not sample_fixtures and not request.node.get_closest_marker("compiled"):
        settings(
            {
                "spark.sql.codegen.wholeStage": "false",
                "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            }
        )


@pytest.fixture
def new_store(spark, tmp_path):
    """Create a store with a small catalog and no sites or observations."""
    return ParquetStore(spark, write_data_folder(tmp_path / "store", CATALOG))


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
