"""A file-based table store with atomic multi-table commits.

Spark writes each change to a new folder. A small JSON manifest under ``_commits`` then lists the
folders that make up every table, and readers use the latest manifest. A job that fails before
committing therefore changes nothing and is safe to rerun. Files are never overwritten or
deleted; ``Store.superseded_folders`` lists the unreferenced folders for a retention job.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.frames import join_null_safe, alias_columns
from tieout.scaling.actions import run_concurrently
from tieout.sources import files
from tieout.sources.csv_files import csv_reader, write_csv

FILE_FORMATS = ("parquet", "csv")

_MAX_KEY_RANGES = 32


@dataclass(frozen=True)
class Overwrite:
    """Replace the table with ``rows``, partitioned by the ``partition_by`` columns."""

    rows: DataFrame
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"the format must be one of {FILE_FORMATS}, not {self.file_format!r}"
            )


@dataclass(frozen=True)
class RegisterFiles:
    """Replace the table with existing Parquet files, which are never copied or modified."""

    paths: Sequence[str]
    schema: StructType


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, replacing all stored rows with a matching key.

    ``key`` must be unique within ``rows``. ``delete_flag`` names an extra boolean column; where
    it is true, the key is deleted instead. Only ``rows`` is written, regardless of table size.
    Upserts are merged on read until ``Store.compact`` rewrites the table.
    """

    rows: DataFrame
    key: Sequence[str]
    delete_flag: str | None = None


@dataclass(frozen=True)
class StagedChange:
    """A change that ``Store.stage`` has written for commit ``version``; ``rows`` reads it back."""

    rows: DataFrame
    listing: "_Listing"
    version: int


Change = Overwrite | RegisterFiles | Append | Upsert | StagedChange


@dataclass(frozen=True)
class _Listing:
    """The metadata for one table in a commit manifest.

    ``tiers`` holds the compaction tier of each appended folder at the end of ``folders``: the
    number of times its rows have been merged.
    """

    schema: dict
    file_format: str = "parquet"
    folders: list[str] = field(default_factory=list)
    partitioned: bool = False
    key: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    version: int = 0
    replaced: int = 0
    tiers: list[int] = field(default_factory=list)


class Store:
    """A snapshot of the tables under ``root`` when opened, plus this instance's later commits.

    Only one writer is supported at a time: a commit fails if another writer has committed since.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._version = 0
        self._tables: dict[str, _Listing] = {}
        self._batches: dict[str, int] = {}
        if latest_commit_file := files.find_last_matching_name(
            spark, f"{self.root}/_commits", "*.json"
        ):
            self._version = int(latest_commit_file.removesuffix(".json"))
            manifest = json.loads(
                files.read_text(spark, self._commit_path(self._version))
            )
            self._tables = {
                name: _Listing(**table) for name, table in manifest["tables"].items()
            }
            self._batches = manifest["batches"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def next_commit(self) -> int:
        """The version number of the next commit."""
        return self._version + 1

    @property
    def names(self) -> list[str]:
        """The table names, in the order they were first committed."""
        return list(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data and upsert folders."""
        table = self._listing(name)
        return self._locate(table.folders + table.upserts)

    def changed_at(self, name: str) -> int:
        """Return the version of the commit that last changed a table's rows."""
        return self._listing(name).version

    def replaced_at(self, name: str) -> int:
        """Return the version of the commit that last overwrote a table, or 0 if none has."""
        return self._listing(name).replaced

    def new_folder(self, name: str) -> str:
        """Return a unique path in the store for files that the next commit will reference."""
        return f"{self.root}/{name}/{self.next_commit:010d}-{uuid4().hex[:8]}"

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of a table. Later commits do not affect the returned DataFrame.

        If given, ``keys`` holds some or all key columns, and only matching rows are returned. The
        filter is applied before upserts are merged. If the first column of ``keys`` is a date or
        bigint, a range filter is pushed down so that the scan can skip data outside those ranges.
        """
        range_filter = None if keys is None else _build_key_range_filter(keys)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys is None:
                return df
            return join_null_safe(
                df.filter(range_filter), keys, keys.columns, "left_semi"
            )

        table = self._listing(name)
        schema = StructType.fromJson(table.schema)
        reader = (
            csv_reader(self.spark) if table.file_format == "csv" else self.spark.read
        )
        loaded_df = reader.load(self._locate(table.folders), table.file_format, schema)
        base_df = filter_by_keys(loaded_df.select(schema.names))
        if not table.upserts:
            return base_df
        upsert_schema = (
            StructType(list(schema)).add("_version", "long").add("_deleted", "boolean")
        )
        upserts_df = filter_by_keys(
            self.spark.read.schema(upsert_schema).parquet(*self._locate(table.upserts))
        )
        unchanged_df = join_null_safe(
            base_df, upserts_df.select(table.key), table.key, "left_anti"
        )
        if len(table.upserts) > 1:
            latest = F.max_by(F.struct("*"), "_version").alias("latest")
            upserts_df = upserts_df.groupBy(table.key).agg(latest).select("latest.*")
        active_df = upserts_df.filter(~F.col("_deleted")).select(schema.names)
        return unchanged_df.unionByName(active_df) if table.folders else active_df

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in self.names:
            self.read(name).createOrReplaceTempView(f"`{name}`")

    def last_batch(self, stream: str) -> int:
        """Return the ID of the last micro-batch that a stream committed, or -1 if none."""
        return self._batches.get(stream, -1)

    def stage(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> StagedChange:
        """Write ``df`` ahead of the next commit, so that a job can read it without a second copy.

        On commit, the staged rows overwrite the table, or are upserted if ``key`` is given.
        """
        listing = self._write(name, Upsert(df, key) if key else Overwrite(df))
        staged_path = self._locate(listing.upserts if key else listing.folders)[-1]
        reader = self.spark.read.schema(df.schema)
        return StagedChange(reader.parquet(staged_path), listing, self.next_commit)

    def commit(
        self, changes: Mapping[str, Change], batches: Mapping[str, int] | None = None
    ) -> None:
        """Atomically apply one change per table and record each stream's micro-batch ID."""
        version = self.next_commit
        listings = self._write_all(changes)
        self._record(
            {name: replace(listings[name], version=version) for name in listings},
            batches,
        )

    def compact(self, min_upserts: int = 0) -> None:
        """Rewrite tables that have accumulated appends or upserts, to speed up reads.

        Tables with fewer than ``min_upserts`` upserts are skipped.
        """
        fragmented_tables = [
            name
            for name, table in self._tables.items()
            if len(self.folders(name)) > 1 and len(table.upserts) >= min_upserts
        ]
        if not fragmented_tables:
            return
        listings = self._write_all(
            {name: Overwrite(self.read(name)) for name in fragmented_tables}
        )
        self._record(
            {
                name: replace(
                    table,
                    version=self.changed_at(name),
                    replaced=self.replaced_at(name),
                )
                for name, table in listings.items()
            }
        )

    def merge_appends(self, fan_in: int) -> None:
        """Merge a table's last ``fan_in`` appended folders whenever they are in the same tier.

        This tiered compaction keeps both the folder count and write amplification logarithmic
        in the number of appends.
        """

        def merge_last_folders(name: str) -> _Listing:
            table = self._tables[name]
            path = self.new_folder(name)
            reader = self.spark.read.schema(StructType.fromJson(table.schema))
            reader.parquet(*self._locate(table.folders[-fan_in:])).write.parquet(path)
            return replace(
                table,
                folders=[*table.folders[:-fan_in], self._relative(path)],
                tiers=[*table.tiers[:-fan_in], table.tiers[-1] + 1],
            )

        def needs_merge(tiers: list[int]) -> bool:
            return len(tiers) >= fan_in and tiers[-fan_in] <= tiers[-1]

        while to_merge := [
            name for name, table in self._tables.items() if needs_merge(table.tiers)
        ]:
            self._record(
                dict(
                    zip(
                        to_merge,
                        run_concurrently(self.spark, merge_last_folders, to_merge),
                    )
                )
            )

    def superseded_folders(self) -> list[str]:
        """Return folders from earlier commits and failed jobs that no current table references."""
        referenced = [folder for name in self.names for folder in self.folders(name)]
        in_use = {*referenced, *(folder.rpartition("/")[0] for folder in referenced)}
        candidates = [
            f"{self.root}/{name}/{child}"
            for name in self.names
            for child in files.list_names(self.spark, f"{self.root}/{name}")
            if child[:10].isdigit() and int(child[:10]) <= self._version
        ]
        return [folder for folder in candidates if folder not in in_use]

    def _record(
        self,
        updated_tables: dict[str, _Listing],
        batches: Mapping[str, int] | None = None,
    ) -> None:
        tables = self._tables | updated_tables
        all_batches = {**self._batches, **(batches or {})}
        listings = {name: asdict(table) for name, table in tables.items()}
        manifest = json.dumps({"tables": listings, "batches": all_batches})
        files.create_text(self.spark, self._commit_path(self.next_commit), manifest)
        self._version, self._tables, self._batches = (
            self.next_commit,
            tables,
            all_batches,
        )

    def _write_all(self, changes: Mapping[str, Change]) -> dict[str, _Listing]:
        listings = run_concurrently(
            self.spark, lambda name: self._write(name, changes[name]), changes
        )
        return dict(zip(changes, listings))

    def _write(self, name: str, change: Change) -> _Listing:
        version = self.next_commit
        path = self.new_folder(name)
        folder = self._relative(path)
        match change:
            case StagedChange(_, listing, staged_version):
                if staged_version != version:
                    raise ValueError(
                        f"the store has changed since the rows of {name} were staged"
                    )
                return listing
            case RegisterFiles(paths, schema):
                registered_paths = [
                    self._relative(files.qualify_path(self.spark, source))
                    for source in paths
                ]
                return _Listing(
                    schema.jsonValue(), folders=registered_paths, replaced=version
                )
            case Overwrite(df, file_format, partition_by):
                if file_format == "csv":
                    write_csv(df, path, partition_by)
                else:
                    df.write.partitionBy(*partition_by).parquet(path)
                schema = df.schema.jsonValue()
                return _Listing(
                    schema, file_format, [folder], bool(partition_by), replaced=version
                )
            case Append(df):
                table = self._extensible(name, df.schema, key=[])
                df.write.parquet(path)
                return replace(
                    table, folders=[*table.folders, folder], tiers=[*table.tiers, 0]
                )
            case Upsert(df, key, delete_flag):
                columns = [column for column in df.columns if column != delete_flag]
                table = self._extensible(name, df.select(columns).schema, list(key))
                is_deleted = (
                    F.col(delete_flag).eqNullSafe(True) if delete_flag else F.lit(False)
                )
                metadata_columns = alias_columns(
                    _version=F.lit(version).cast("long"), _deleted=is_deleted
                )
                df.select(*columns, *metadata_columns).write.parquet(path)
                return replace(table, key=list(key), upserts=[*table.upserts, folder])

    def _extensible(self, name: str, schema: StructType, key: list[str]) -> _Listing:
        """Validate an append or upsert and return the table's listing, or a new one if absent."""
        table = self._tables.get(name, _Listing(schema.jsonValue()))
        stored_schema = StructType.fromJson(table.schema).simpleString()
        if schema.simpleString() != stored_schema:
            raise ValueError(f"these rows do not fit {name}, which is {stored_schema}")
        if table.file_format != "parquet" or table.partitioned:
            raise ValueError(f"{name} is CSV or partitioned, and can only be replaced")
        if table.upserts and key != table.key:
            raise ValueError(
                f"{name} has upserts by {table.key}; compact the store first"
            )
        return table

    def _listing(self, name: str) -> _Listing:
        if name not in self._tables:
            raise LookupError(f"there is no table {name} in {self.root}")
        return self._tables[name]

    def _locate(self, folders: list[str]) -> list[str]:
        """Resolve folders to fully qualified paths.

        Folders inside the store are recorded relative to the root, so it can be moved or copied.
        """
        return [
            folder if ":/" in folder else f"{self.root}/{folder}" for folder in folders
        ]

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"


def _build_key_range_filter(keys: DataFrame) -> Column:
    """Build a predicate of a few ranges that cover every value of the first key column.

    Unlike a join on the keys, it can be pushed down and checked against Parquet page statistics.
    """
    name, data_type = keys.dtypes[0]
    if data_type not in ("date", "bigint"):
        return F.lit(True)
    key_col = F.col(name)
    numeric_key = (F.unix_date(key_col) if data_type == "date" else key_col).cast(
        "double"
    )
    min_key, max_key = map(
        F.lit, keys.agg(F.min(numeric_key), F.max(numeric_key)).first()
    )
    bucket = F.floor(
        F.try_divide(numeric_key - min_key, max_key - min_key) * _MAX_KEY_RANGES
    )
    ranges = (
        keys.groupBy(bucket, key_col.isNull())
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    predicates = [
        key_col.between(low, high) for *_, low, high in ranges if low is not None
    ]
    has_null_key = len(predicates) < len(ranges)
    return reduce(
        operator.or_, predicates, key_col.isNull() if has_null_key else F.lit(False)
    )
