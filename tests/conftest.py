"""Shared test fixtures for the Spark session and data folders."""

from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shelfcast.operators.training import build_production_features, train
from shelfcast.plans import stages
from shelfcast.sources.folders import Folder
from tests.helpers import (
    FAST_TREE_SETTINGS,
    make_arrow_table,
    get_sample_dir,
    write_inputs,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def quick_model(spark, small_dir):
    return train(
        build_production_features(stages.load_monthly_demand(spark, small_dir)),
        settings=FAST_TREE_SETTINGS,
    )


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame with the schema of the named input table."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a failure just before a commit to a folder whose path contains a given substring."""

    @contextmanager
    def inject_failure(path_part, after=0):
        original_staged = Folder.staged
        allowed_commits = iter(range(after))

        @contextmanager
        def stage_with_failure(folder, name):
            with original_staged(folder, name) as staging:
                yield staging
                if (
                    path_part in folder.path.rpartition("/out/")[2]
                    and next(allowed_commits, None) is None
                ):
                    raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "staged", stage_with_failure)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
