"""Tables with atomic commits, updated by batch and streaming jobs.

Overwriting a Parquet directory deletes before it writes, so a failure in between loses data. Jobs
write new directories instead, then commit a small index file that lists the current ones::

    <root>/<dataset>/revision=<id>/[<column>=<value>/]part-...
    <root>/_index/<number>.json

A run deletes the directories it wrote one revision after replacing them. Directories from earlier
runs are left in place and listed by ``Store.unused_paths``. Concurrent writers to the same
store are not supported.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from partpulse.sources.files import HadoopFileSystem
from partpulse.sources.schemas import conform_to_schema, to_ddl
from partpulse.sources.scratch import (
    materialize_with_metric,
    new_scratch_path,
    scratch_scope,
)

_log = logging.getLogger(__name__)

# After this many appends, a partition is compacted into a single directory.
MAX_APPENDS = 32


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a temporary scratch path for a trial run without one."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return new_scratch_path(spark, "output")


@dataclass(frozen=True)
class Dataset:
    """The definition of a stored table.

    Attributes:
        partition_by: The partition column. Values must be numbers, dates or path-safe strings.
        regroup: Whether to rebalance by the partition column before writing. This keeps the file
            count low for small partitions and still spreads large ones over many tasks.
    """

    name: str
    columns: dict[str, str]
    partition_by: str | None = None
    regroup: bool = True

    def partition_folder(self, value: object) -> str:
        return f"{self.partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


class Store:
    """The committed datasets under ``<output_dir>/<name>``."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str) -> None:
        self.spark = spark
        self.root = f"{resolve_output_dir(spark, output_dir)}/{name}"
        self.files = HadoopFileSystem(spark, self.root)
        self._index = {"number": 0, "notes": {}, "datasets": {}, "folders": {}}
        if index_files := self.files.names(f"{self.root}/_index"):
            self._index = json.loads(
                self.files.read_text(f"{self.root}/_index/{index_files[-1]}")
            )

    @property
    def is_empty(self) -> bool:
        return self._index["number"] == 0

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed together with the data, such as a stream's offset."""
        return self._index["notes"]

    def dataset(self, name: str) -> Dataset:
        """Return the dataset definition recorded at write time."""
        return Dataset(**self._index["datasets"][name])

    def paths(
        self, dataset: Dataset, partitions: Collection | None = None
    ) -> list[str]:
        """Return a dataset's current directories, optionally for the given partition values."""
        paths_by_partition = self._index["folders"].get(dataset.name, {})
        partition_keys = (
            paths_by_partition
            if partitions is None
            else set(map(dataset.partition_folder, partitions))
        )
        return [
            f"{self.root}/{path}"
            for key in sorted(partition_keys)
            for path in paths_by_partition.get(key, [])
        ]

    def read(self, dataset: Dataset, partitions: Collection | None = None) -> DataFrame:
        """Read a dataset or the given partitions. The result is empty before the first write."""
        paths = self.paths(dataset, partitions)
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in dataset.columns.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(dataset.columns))
        df = reader.option("basePath", f"{self.root}/{dataset.name}").parquet(*paths)
        return df.select(*dataset.columns)

    @contextmanager
    def revise(self, **notes: Any) -> Iterator["Revision"]:
        """Atomically commit the block's writes and the ``notes`` metadata if the block succeeds.

        If the block raises, its writes are rolled back. Intermediate results are always deleted
        when the block exits.
        """
        index = deepcopy(self._index)
        index["number"] += 1
        index["notes"].update(notes)
        with scratch_scope(self.spark), ExitStack() as rollback_stack:
            yield Revision(self, index, rollback_stack)
        with self.files.draft_folder(f"{self.root}/_index") as staging_dir:
            index_file = f"{index['number']:012d}.json"
            self.files.write(
                f"{staging_dir}/{index_file}", json.dumps(index, indent=1).encode()
            )
            self.files.publish(
                f"{staging_dir}/{index_file}", f"{self.root}/_index/{index_file}"
            )
        # Retain the previous revision's files, since it may still have active readers.
        retained_paths, self._index = self._current_paths(), index
        retained_paths |= self._current_paths()
        self.files.retire(
            keep=retained_paths | {path.rpartition("/")[0] for path in retained_paths}
        )
        _log.info("published revision %d of %s", index["number"], self.root)

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted directories, followed by old index files.

        Call this only while no job is writing.
        """
        current_paths = self._current_paths()
        current_parent_dirs = {path.rpartition("/")[0] for path in current_paths}
        candidates = []
        for dataset_name in self.files.names(self.root):
            for name in self.files.names(f"{self.root}/{dataset_name}"):
                directory = f"{self.root}/{dataset_name}/{name}"
                if directory in current_parent_dirs:
                    candidates += [
                        f"{directory}/{partition}"
                        for partition in self.files.names(directory)
                    ]
                elif name.startswith("revision="):
                    candidates.append(directory)
        index_paths = [
            f"{self.root}/_index/{name}"
            for name in self.files.names(f"{self.root}/_index")
        ]
        return [path for path in candidates if path not in current_paths] + index_paths[
            :-1
        ]

    def _current_paths(self) -> set[str]:
        return {
            p
            for name in self._index["datasets"]
            for p in self.paths(self.dataset(name))
        }


class Revision:
    """A set of uncommitted writes, at most one per dataset."""

    def __init__(
        self, store: Store, index: dict[str, Any], rollback_stack: ExitStack
    ) -> None:
        self.store = store
        self.notes = index["notes"]
        self._index = index
        self._new_folders = rollback_stack

    def replace(
        self, dataset: Dataset, df: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Overwrite the whole dataset, or only the given partitions, with ``df``.

        A listed partition with no new rows becomes empty. Rows in unlisted partitions are appended.
        """
        paths_by_partition = {}
        if partitions is not None:
            replaced_keys = set(map(dataset.partition_folder, partitions))
            existing_paths = self._index["folders"].get(dataset.name, {})
            paths_by_partition = {
                key: paths
                for key, paths in existing_paths.items()
                if key not in replaced_keys
            }
        for key, path in self._write(dataset, df).items():
            paths_by_partition.setdefault(key, []).append(path)
        self._index["folders"][dataset.name] = paths_by_partition
        self._index["datasets"][dataset.name] = asdict(dataset)

    def append(self, dataset: Dataset, df: DataFrame, partitions: Collection) -> None:
        """Append ``df``, whose rows fall in ``partitions``, compacting any at ``MAX_APPENDS``."""
        partitions_to_compact = [
            p for p in partitions if len(self.store.paths(dataset, [p])) >= MAX_APPENDS
        ]
        if partitions_to_compact:
            df = self.store.read(dataset, partitions_to_compact).unionByName(
                df.select(*dataset.columns)
            )
        self.replace(dataset, df, partitions_to_compact)

    def upsert(
        self,
        dataset: Dataset,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions affected by ``changes`` with ``merge(existing, changes)``."""
        partition_metric = expr(f"collect_set(struct(string({dataset.partition_by})))")
        changes, affected_partitions = materialize_with_metric(
            changes, partition_metric
        )
        if partitions := [value for (value,) in affected_partitions]:
            self.replace(
                dataset,
                merge(self.store.read(dataset, partitions), changes),
                partitions,
            )

    def _write(self, dataset: Dataset, df: DataFrame) -> dict[str, str]:
        root, fs = self.store.root, self.store.files
        prefix = f"revision={self._index['number']:06d}"
        path = self._new_folders.enter_context(
            fs.new_folder(f"{root}/{dataset.name}", prefix)
        )
        relative_path = path.removeprefix(f"{root}/")
        df = conform_to_schema(df, dataset.columns)
        if dataset.partition_by and dataset.regroup:
            df = df.hint("rebalance", dataset.partition_by)
        df.write.parquet(path, mode="append", partitionBy=dataset.partition_by)
        if not dataset.partition_by:
            return {"": relative_path}
        return {key: f"{relative_path}/{key}" for key in fs.names(path)}
