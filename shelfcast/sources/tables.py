"""Parquet tables with atomic full overwrites, partition overwrites and appends."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfcast.runtime import cached, run_concurrently
from shelfcast.sources.folders import Commit, CommitLog, Folder

# Maps each partition ID to the names of the commits that contain its rows.
Layers = dict[int, list[str]]

# Maximum number of layers per partition for streaming writes.
STREAM_LAYERS = 8

_PARTITION_COLUMN = "part"
_LAYERS_FILE = "_layers.json"


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def collect_partition_ids(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition IDs. They are periods or hash buckets, so the set is small."""
    return set(df.agg(collect_set(partition_expr)).head()[0])


class SnapshotTable:
    """A table that is fully replaced on each write. Earlier versions remain readable in place."""

    def __init__(self, root: Folder, schema: StructType):
        self.commits = CommitLog(root)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.commits.latest() is not None

    def write(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the current version and read it back."""
        with self.commits.begin() as commit:
            df.select(*self.schema.names).write.parquet(commit.folder.path)
        return (self.commits.root / commit.name).read_parquet(self.schema)

    def read(self) -> DataFrame:
        """Return the current version, or an empty DataFrame before the first write."""
        latest = self.commits.latest()
        if latest is None:
            return create_empty_table(self.commits.root.spark, self.schema)
        return latest.folder.read_parquet(self.schema)


def publish(df: DataFrame, root: Folder) -> DataFrame:
    """Replace the snapshot table at ``root`` with ``df`` and read it back."""
    return SnapshotTable(root, df.schema).write(df)


def publish_all(
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]], root: Folder
) -> dict[str, DataFrame]:
    """Publish independent tables concurrently, each to a subfolder named after it.

    Pass a table as a callable if building it triggers Spark jobs, so those also run concurrently.
    """

    def build_and_publish(name: str) -> DataFrame:
        table = tables[name]
        return publish(table if isinstance(table, DataFrame) else table(), root / name)

    tasks = [partial(build_and_publish, name) for name in tables]
    return dict(zip(tables, run_concurrently(root.spark, tasks)))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table published at ``path``."""
    latest = CommitLog(Folder(spark, path)).latest()
    if latest is None:
        raise FileNotFoundError(f"No table has been published at {path}.")
    return spark.read.parquet(latest.folder.path)


class PartitionedTable:
    """A table that supports writing some partitions without rewriting the others.

    ``partition_expr`` is an integer expression over the table's columns. Each commit contains its
    data files and a manifest of the commits (layers) that currently make up each partition. Files
    are sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        root: Folder,
        schema: StructType,
        partition_expr: Column,
        sort_by: Sequence[str] = (),
    ):
        self.commits = CommitLog(root)
        self.schema = schema
        self.partition = partition_expr
        self.sort_by = sort_by

    def layers(self) -> Layers:
        """Return each partition's layers from the latest manifest."""
        latest = self.commits.latest()
        manifest = latest.folder.read_json(_LAYERS_FILE) if latest else {}
        return {int(part): commits for part, commits in manifest.items()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        layers = self.layers()
        selected_parts = layers if partitions is None else layers.keys() & partitions
        return self.read_layers({part: layers[part] for part in selected_parts})

    def read_layers(self, layers: Layers) -> DataFrame:
        """Read the given layers, which may belong to an earlier version of the table."""
        root = self.commits.root
        paths = [
            (root / commit / f"{_PARTITION_COLUMN}={part}").path
            for part, commits in layers.items()
            for commit in commits
        ]
        if not paths:
            return create_empty_table(root.spark, self.schema)
        return root.spark.read.schema(self.schema).parquet(*paths)

    def write(
        self,
        df: DataFrame,
        replacing: Collection[int] | None = None,
        label: str = "run",
    ) -> None:
        """Atomically truncate the partitions in ``replacing`` and append ``df``.

        By default, replace the partitions present in ``df`` (dynamic partition overwrite).
        """

        def get_retained_layers(
            part: int, layers: list[str], is_written: bool
        ) -> list[str]:
            return (
                []
                if (is_written if replacing is None else part in replacing)
                else layers
            )

        self._commit(df, label, get_retained_layers)

    def _commit(
        self,
        df: DataFrame,
        label: str,
        get_retained_layers: Callable[[int, list[str], bool], list[str]],
    ) -> None:
        """Commit ``df`` as a new layer on top of each partition's retained layers."""
        old_layers = self.layers()
        with self.commits.begin(label) as commit:
            _write_partitioned(df, self.schema, self.partition, commit, self.sort_by)
            split_names = (name.partition("=") for name in commit.folder.names())
            written_parts = {
                int(value)
                for column, _, value in split_names
                if column == _PARTITION_COLUMN
            }
            new_layers = {
                part: get_retained_layers(part, old_layers[part], part in written_parts)
                for part in old_layers
            }
            new_layers |= {
                part: [*new_layers.get(part, []), commit.name] for part in written_parts
            }
            commit.folder.write_json(
                _LAYERS_FILE,
                {part: new_layers[part] for part in new_layers if new_layers[part]},
            )


class LayeredTable(PartitionedTable):
    """A table that adds each batch exactly once, as a new layer containing only that batch's rows.

    Once a partition reaches ``max_layers``, the batch is compacted with its newest layers. An older
    layer is included only when the newer ones total at least half its size, so large layers are
    rarely rewritten.
    """

    def __init__(
        self,
        root: Folder,
        schema: StructType,
        partition_expr: Column,
        compact: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
        max_layers: int = STREAM_LAYERS,
    ):
        super().__init__(root, schema, partition_expr, sort_by)
        self.fold = compact
        self.max_layers = max_layers

    def add(self, df: DataFrame, batch_label: str) -> None:
        """Add ``df`` unless a batch with this label has already been committed."""
        if self.commits.has(batch_label):
            return
        layers = self.layers()
        full_parts = {part for part in layers if len(layers[part]) >= self.max_layers}
        if not full_parts:
            return self._supersede({}, df, batch_label)
        with cached(df):
            parts_to_compact = full_parts & collect_partition_ids(df, self.partition)
            layers_to_compact = {
                part: self._newest(part, layers[part]) for part in parts_to_compact
            }
            self._supersede(
                layers_to_compact,
                self.fold(self.read_layers(layers_to_compact).unionByName(df)),
                batch_label,
            )

    def _newest(self, part: int, layers: list[str]) -> list[str]:
        sizes = [
            (self.commits.root / name / f"{_PARTITION_COLUMN}={part}").size()
            for name in layers
        ]
        start = len(layers) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return layers[start:]

    def _supersede(
        self, compacted_layers: Layers, df: DataFrame, batch_label: str
    ) -> None:
        def get_retained_layers(part: int, layers: list[str], _: bool) -> list[str]:
            return [
                name for name in layers if name not in compacted_layers.get(part, ())
            ]

        # Rebalancing gives each partition few files and still splits a large one over many tasks.
        rebalanced_df = df.withColumn("target", self.partition).hint(
            "rebalance", "target"
        )
        self._commit(rebalanced_df, batch_label, get_retained_layers)


class AppendTable:
    """An append-only table whose folder can be read by any batch or streaming Parquet reader.

    ``partition_expr`` is an integer expression over the table's columns, such as the month of a
    timestamp.
    """

    def __init__(
        self, root: Folder, schema: StructType, partition_expr: Column | None = None
    ):
        self.commits = CommitLog(root)
        self.schema = schema
        self.partition = lit(0) if partition_expr is None else partition_expr

    def append(self, df: DataFrame, batch_label: str | None = None) -> None:
        """Append ``df`` unless a batch with this label has already been committed."""
        if batch_label is None or not self.commits.has(batch_label):
            with self.commits.begin(batch_label or "run") as commit:
                self.fill(commit, df)

    def fill(self, commit: Commit, df: DataFrame) -> None:
        """Write ``df`` to a commit opened by the caller."""
        _write_partitioned(df, self.schema, self.partition, commit)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        root = self.commits.root
        if self.commits.latest() is None:
            return create_empty_table(root.spark, self.schema)
        df = root.read_parquet(
            StructType([*self.schema, StructField(_PARTITION_COLUMN, IntegerType())])
        )
        if partitions is not None:
            df = df.filter(col(_PARTITION_COLUMN).isin(list(partitions)))
        return df.drop(_PARTITION_COLUMN)

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows added by the given commits without listing other commits' files."""
        reader = self.commits.root.spark.read.schema(self.schema)
        return reader.parquet(
            *(commit.folder.path for commit in commits), recursiveFileLookup=True
        )


def _write_partitioned(
    df: DataFrame,
    schema: StructType,
    partition_expr: Column,
    commit: Commit,
    sort_by: Sequence[str] = (),
) -> None:
    output_df = df.select(*schema.names, partition_expr.alias(_PARTITION_COLUMN))
    output_df.sortWithinPartitions(_PARTITION_COLUMN, *sort_by).write.partitionBy(
        _PARTITION_COLUMN
    ).parquet(commit.folder.path)
