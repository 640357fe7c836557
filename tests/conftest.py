import pytest

from reelshift.scratch import release_scratch
from reelshift.session import build_session
from tests.awkward import make_edge_case_tables
from tests.shop import make_shop_tables
from tests.support import NO_BROADCASTS, settings, write_source

# The tests run thousands of tiny jobs, all too short to benefit from the JVM's optimising compiler.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {_FAST_JIT_OPTIONS}",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    release_scratch()


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def shop_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("shop"), **make_shop_tables())


@pytest.fixture(scope="session")
def bare_source(tmp_path_factory):
    """Write source tables that are empty except for the one city required to open a store."""
    city_rows = [{"city_id": 1, "country_id": 1, "country": "Orvanthia"}]
    return write_source(tmp_path_factory.mktemp("bare"), city=city_rows)


@pytest.fixture
def make_source(tmp_path):
    """Return a factory that writes tables to the test's source directory; later calls overwrite."""
    return lambda **tables: write_source(tmp_path / "source", **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that small inputs exercise the code paths for large tables."""
    with settings(spark, NO_BROADCASTS):
        yield
