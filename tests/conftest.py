import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lowtide.operators import ordering, similarity, skew
from lowtide.plans import inputs
from lowtide.session import build_session
from lowtide.sources.store import Store
from tests.awkward_market import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Share the codegen cache across sessions; compilation dominates job time on tiny tables.
        "spark.sql.artifact.isolation.enabled": "false",
        # On tiny tables the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone far from UTC and with daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("lowtide tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that resolves the sample data directory for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes input tables and returns their directory. Tables never supplied are empty."""
    return lambda **rows: write_tables(tmp_path / "input", **rows)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="class")
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables by disabling auto-broadcast and lowering hot-key thresholds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SLICE", 3)
        patch.setattr(ordering, "LONGEST_LIST_PER_TASK", 6)
        patch.setattr(similarity, "BLOCK_ROWS", 4)
        patch.setattr(inputs, "MAX_BROADCAST_TICKERS", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        yield
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def stop_at_commit() -> Iterator[Callable[..., AbstractContextManager]]:
    """Yield a context manager that injects and expects a failure just before or after a location's next commit."""
    original_commit = Store.commit
    fail_after_commit = {}

    def commit_or_fail(store: Store) -> None:
        if fail_after_commit.get(store.location, True):
            original_commit(store)
        if store.location in fail_after_commit:
            raise OSError("stopped by the test")

    @contextmanager
    def inject_failure(location: str, after: bool = False) -> Iterator[None]:
        fail_after_commit[location] = after
        with pytest.raises(Exception, match="stopped by the test"):
            yield
        del fail_after_commit[location]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", commit_or_fail)
        yield inject_failure


@pytest.fixture(scope="class")
def side_by_side(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[str, Future]]]:
    """Yield a function that runs a task concurrently for the ``name`` parameter of each selected test in the class.

    On small tables, job time is dominated by query planning, which is single-threaded.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield lambda task: {name: pool.submit(task, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)
