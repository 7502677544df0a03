"""Result tables on plain Parquet with atomic appends and updates.

A table's release lists the Parquet directories of each partition, so an update rewrites only the affected partitions
and commits atomically. Each table supports one writer at a time; if two writes overlap, the later commit fails.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch.session import new_scratch_path
from keelwatch.sources import filesystem
from keelwatch.sources.releases import VersionedOutput

# Jobs that append continuously compact a partition once it has more directories than this.
MOST_PIECES = 32

_PARTITION_COLUMN = "table_partition"
_DEFAULT_PARTITION = "all"
_NUM_HASH_BUCKETS = 16


def day_partition(time_col: str) -> str:
    """Return a SQL expression that partitions by the date of a timestamp column."""
    return f"CAST({time_col} AS DATE)"


def hash_bucket_partition(key_col: str) -> str:
    """Return a SQL expression that hash-partitions a string column, so loading one key rewrites only its bucket."""
    return f"pmod(xxhash64({key_col}), {_NUM_HASH_BUCKETS})"


class Table:
    """A versioned Parquet table. ``partition_by`` is a date or integer SQL expression, fixed by the first write.

    Key columns must not contain nulls. Methods that compare incoming rows with stored rows evaluate their input more
    than once, so stage DataFrames that are expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None,
        written_dirs: set[str],
    ):
        self.spark = spark
        self.root = root
        self._written_here = written_dirs
        self._releases = VersionedOutput(spark, root)
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has been written, even with zero rows."""
        return self._releases.current() is not None

    def partitions(self) -> list[str]:
        """Return the table's sorted partition values."""
        return sorted(_get_partition_dirs(self._releases.current()))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        release = self._releases.current()
        if self._partitioning(release) is None:
            return [_DEFAULT_PARTITION]
        return sorted(df.agg(F.collect_set(self._partition_of_row(release))).first()[0])

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or of the whole table. Later writes do not affect the result."""
        return self._read(self._releases.current(), partitions)

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows. Skip the write if ``load`` matches the latest load ID, as when a stream replays a batch."""
        release = self._releases.current()
        if load is None or release is None or release["load"] != load:
            self._commit(release, df, load=load)

    def replace(
        self, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        release = self._releases.current()
        self._commit(
            release,
            df,
            _get_partition_dirs(release) if partitions is None else partitions,
        )

    def rewrite(
        self, partitions: Sequence[object], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows."""
        release = self._releases.current()
        if partitions:
            self._commit(
                release, transform(self._read(release, partitions)), partitions
            )

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose key is not yet in their partition. The first key column should be an ID or a name."""
        release = self._releases.current()
        if release:
            # IDs tend to increase over time, so a range filter lets the scan skip most of the stored files.
            pruning_aggs = (
                F.collect_set(self._partition_of_row(release)),
                F.min(keys[0]),
                F.max(keys[0]),
            )
            partitions, min_key, max_key = df.agg(*pruning_aggs).first()
            existing_keys = (
                self._read(release, partitions)
                .where(F.col(keys[0]).between(min_key, max_key))
                .select(*keys)
            )
            df = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
        self._commit(release, df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key in the affected partitions."""

        def merge(existing_df: DataFrame) -> DataFrame:
            return df.unionByName(
                existing_df.join(df.select(*keys), list(keys), "left_anti")
            )

        if self.exists():
            self.rewrite(self.partitions_of(df), merge)
        else:
            self._commit(None, df)

    def compact(
        self, max_dirs: int = 1, merge: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact every partition that has accumulated more than ``max_dirs`` directories from appends."""
        partition_dirs = _get_partition_dirs(self._releases.current())
        self.rewrite(
            [
                partition
                for partition, dirs in partition_dirs.items()
                if len(dirs) > max_dirs
            ],
            merge,
        )

    def superseded_folders(self) -> list[str]:
        """List directories not in the current release. Their owner may delete them while no job uses the table."""
        live_dirs = {
            path
            for dirs in _get_partition_dirs(self._releases.current()).values()
            for path in dirs
        }
        write_ids = filesystem.list_directory(self.spark, f"{self.root}/data")
        dirs = [
            path
            for write_id in write_ids
            for path in self._written(f"data/{write_id}").values()
        ]
        return [f"{self.root}/{path}" for path in dirs if path not in live_dirs]

    def _partitioning(self, release: dict | None) -> str | None:
        return release["partition_by"] if release else self._partition_by

    def _partition_of_row(self, release: dict | None) -> Column:
        expression = self._partitioning(release)
        return (
            F.coalesce(F.expr(expression).cast("string"), F.lit(str(None)))
            if expression
            else F.lit(_DEFAULT_PARTITION)
        )

    def _read(
        self, release: dict | None, partitions: Iterable[object] | None
    ) -> DataFrame:
        if release is None:
            raise FileNotFoundError(f"No table has been written to {self.root}")
        partition_dirs = _get_partition_dirs(release)
        selected = (
            partition_dirs if partitions is None else sorted(set(map(str, partitions)))
        )
        paths = [
            f"{self.root}/{path}"
            for partition in selected
            for path in partition_dirs.get(partition, [])
        ]
        return self.spark.read.schema(_parse_schema(release)).parquet(*paths)

    def _commit(
        self,
        release: dict | None,
        df: DataFrame,
        overwrite_partitions: Iterable[object] = (),
        load: str | None = None,
    ) -> None:
        """Write ``df`` and publish it as the next version after the release it was derived from."""
        overwritten = set(map(str, overwrite_partitions))
        retained = {
            partition: dirs
            for partition, dirs in _get_partition_dirs(release).items()
            if partition not in overwritten
        }
        if (
            retained
            and _get_column_types(_parse_schema(release)).items()
            - _get_column_types(df.schema).items()
        ):
            raise ValueError(
                f"Rows for {self.root} may add columns, but must keep {_parse_schema(release).simpleString()}"
            )
        data_dir = self._releases.new_folder()
        if self._partitioning(release) is None:
            df.write.parquet(
                f"{self.root}/{data_dir}/{_PARTITION_COLUMN}={_DEFAULT_PARTITION}"
            )
        else:
            # Rebalancing coalesces small partitions into few files and splits skewed ones across many tasks.
            rebalanced_df = df.withColumn(
                _PARTITION_COLUMN, self._partition_of_row(release)
            ).hint("rebalance", _PARTITION_COLUMN)
            rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.root}/{data_dir}"
            )
        updated = {
            partition: [*retained.get(partition, []), path]
            for partition, path in self._written(data_dir).items()
        }
        self._written_here.update(
            f"{self.root}/{paths[-1]}" for paths in updated.values()
        )
        manifest = {
            "schema": df.schema.json(),
            "partition_by": self._partitioning(release),
            "partitions": retained | updated,
            "load": load or (release and release["load"]),
        }
        self._releases.publish(manifest, release)

    def _written(self, data_dir: str) -> dict[str, str]:
        """Map each partition produced by a single write to its directory."""
        prefix = f"{_PARTITION_COLUMN}="
        names = filesystem.list_directory(self.spark, f"{self.root}/{data_dir}")
        return {
            name.removeprefix(prefix): f"{data_dir}/{name}"
            for name in names
            if name.startswith(prefix)
        }


@dataclass(frozen=True)
class Store:
    """A root directory where jobs store their tables, exports and streaming checkpoints.

    ``written`` tracks the data directories created through this instance, which are the only ones a job may delete.
    """

    spark: SparkSession
    root: str
    written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store root."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named table. ``partition_by`` is only needed for the first write."""
        return Table(self.spark, self.path(name), partition_by, self.written)


def _get_partition_dirs(release: dict | None) -> dict[str, list[str]]:
    return release["partitions"] if release else {}


def _parse_schema(release: dict) -> StructType:
    return StructType.fromJson(json.loads(release["schema"]))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
