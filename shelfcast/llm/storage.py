"""Read input tables and write intermediate tables to shared storage to survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.lookup import Lookup
from shelfcast.runtime import get_shared_folder
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import get_input_path

# Spark does not free a broadcast right after its last use, so a job's lookups accumulate in memory.
_LOOKUP_SHARE = 1 / 32


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``, including any extra columns."""
    return spark.read.parquet(get_input_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages from ``data_dir``."""
    return spark.read.parquet(get_input_path(data_dir, "pages"))


class Workspace(Folder):
    """A uniquely named folder in shared storage for intermediate tables."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
        )
        self._held: list[DataFrame] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        Unlike a checkpoint, the result is compressed and supports column pruning.
        """
        folder = self / name
        df.write.parquet(folder.path, compression="zstd")
        self._release()
        return folder.read_parquet(df.schema)

    def lookup(
        self, df: DataFrame, *join_keys: str, share: float = _LOOKUP_SHARE
    ) -> Lookup:
        """Build a lookup that uses a broadcast join if very small and a salted join otherwise.

        The DataFrame is only cached, until the next ``store`` call, so no files are written. Derive
        it from stored tables so that lost partitions can be recomputed from them.
        """
        return Lookup(df, join_keys, share, keep=self._hold)

    def discard(self) -> None:
        """Unpersist cached lookups and delete the folder with all its contents."""
        self._release()
        self._file_system.delete(self._hadoop_path, True)

    def _hold(self, df: DataFrame) -> DataFrame:
        self._held.append(df)
        return df.persist()

    def _release(self) -> None:
        while self._held:
            self._held.pop().unpersist()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace, deleted on exit. Checkpoint any results needed afterwards."""
    workspace = Workspace(spark)
    try:
        yield workspace
    finally:
        workspace.discard()
