"""A versioned Parquet table that supports upserts by key without a full rewrite."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, rank

from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.skew import broadcast_if_small
from fundatlas.sources.sinks import cached, write_table
from fundatlas.workspace import list_matching_paths

_KEY_RANGE_COLUMN = "key_range"

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


class KeyedTable:
    """A single-writer, merge-on-read Parquet table under ``path``. Later versions may add columns.

    ``full-N`` is a snapshot at version N, and ``change-N`` is a delta with only the keys upserted in
    that version. A directory is committed and immutable once Spark writes its ``_SUCCESS`` marker, so a
    failed job leaves the previous version readable. After ``max_changes`` deltas, the next write
    compacts the table into a snapshot to keep reads cheap; earlier directories may then be archived.

    If the first key is a row number, ``keys_per_range`` range-partitions each directory by that key.
    Only partitions affected by deltas are then joined to them, and key lookups use partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 16,
        keys_per_range: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes
        self._range = (
            expr(f"nvl({self.keys[0]} DIV {keys_per_range}, 0)")
            if keys_per_range
            else None
        )
        self._opened: dict[str, DataFrame] = {}

    def has(self, version: int) -> bool:
        """Return whether the table has reached ``version``. Versions start at 0."""
        return version < self._next_version()

    def read(
        self, version: int | None = None, *, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at ``version`` (default: latest), optionally filtered to rows matching ``keys``.

        Later writes do not affect the result.
        """
        version_dfs = [
            self._open(self._location(*entry)) for entry in self._folders(version)
        ]
        if not version_dfs:
            raise FileNotFoundError(f"No complete version of a table at {self.path}")
        if keys is not None:
            partition_filter = self._touched_by(keys)
            lookup_keys = broadcast_if_small(keys.select(*self.keys))
            version_dfs = [
                join_on_keys(
                    df.filter(partition_filter), lookup_keys, self.keys, "semi"
                )
                for df in version_dfs
            ]
            return self._newest(version_dfs).drop(_KEY_RANGE_COLUMN)
        snapshot, *deltas = version_dfs
        if not deltas:
            return snapshot.drop(_KEY_RANGE_COLUMN)
        upserted_keys = reduce(
            DataFrame.union, (delta.select(*self.keys) for delta in deltas)
        )
        in_changed_partition = self._touched_by(upserted_keys)
        unchanged = join_on_keys(
            snapshot.filter(in_changed_partition),
            broadcast_if_small(upserted_keys),
            self.keys,
            "anti",
        )
        return reduce(
            _union_by_name,
            [snapshot.filter(~in_changed_partition), unchanged, self._newest(deltas)],
        ).drop(_KEY_RANGE_COLUMN)

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as a full snapshot at the next version.

        Passing ``version`` makes the call idempotent: it is a no-op if that version is already committed.
        """
        self._store(df, version, "full")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys. See ``overwrite`` for ``version``."""
        n_versions = len(self._folders())
        if n_versions == 0:
            self.overwrite(df, version)
        elif n_versions <= self.max_changes:
            self._store(df, version, "change")
        else:
            with cached(df):
                self.overwrite(
                    _union_by_name(
                        join_on_keys(self.read(), df, self.keys, "anti"), df
                    ),
                    version,
                )

    def _open(self, location: str) -> DataFrame:
        if location not in self._opened:
            self._opened[location] = self.spark.read.parquet(location)
        df = self._opened[location]
        return (
            df if self._range is None else df.filter(col(_KEY_RANGE_COLUMN).isNotNull())
        )

    def _touched_by(self, df: DataFrame) -> Column:
        """Build a partition filter for the key ranges present in ``df``."""
        if self._range is None:
            return lit(True)
        range_ids = ", ".join(
            str(range_id) for (range_id,) in df.select(self._range).distinct().collect()
        )
        return expr(f"{_KEY_RANGE_COLUMN} IN ({range_ids})" if range_ids else "false")

    def _newest(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return each key's rows from the latest version containing it. Inputs must be ordered oldest first."""
        if len(version_dfs) == 1:
            return version_dfs[0]
        combined = reduce(
            _union_by_name,
            (
                df.withColumn("_order", lit(order))
                for order, df in enumerate(version_dfs)
            ),
        )
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_order"))
        )
        return (
            combined.withColumn("_order", recency_rank)
            .filter("_order = 1")
            .drop("_order")
        )

    def _folders(self, max_version: int | None = None) -> list[tuple[int, str]]:
        """List ``(version, kind)`` for the latest committed snapshot and its subsequent deltas."""
        markers = list_matching_paths(
            self.spark, self.path + "/{full,change}-*/_SUCCESS"
        )
        name_parts = (marker.split("/")[-2].split("-") for marker in markers)
        versions = sorted(
            (int(number), kind)
            for kind, number in name_parts
            if max_version is None or int(number) <= max_version
        )
        snapshot_index = max(
            (index for index, (_, kind) in enumerate(versions) if kind == "full"),
            default=0,
        )
        return versions[snapshot_index:]

    def _next_version(self) -> int:
        return max((version + 1 for version, _ in self._folders()), default=0)

    def _location(self, version: int, kind: str) -> str:
        return f"{self.path}/{kind}-{version:08d}"

    def _store(self, df: DataFrame, version: int | None, kind: str) -> None:
        if version is None:
            version = self._next_version()
        elif self.has(version):
            return
        location = self._location(version, kind)
        partition_by = []
        if self._range is not None:
            # A placeholder row in the null partition preserves the schema when the DataFrame is empty.
            placeholder = self.spark.range(0, 1, 1, 1).select(
                lit(None).cast("long").alias(_KEY_RANGE_COLUMN)
            )
            df = _union_by_name(
                df.withColumn(_KEY_RANGE_COLUMN, self._range), placeholder
            )
            partition_by = [_KEY_RANGE_COLUMN]
        self._opened[location] = write_table(df, location, partition_by)
