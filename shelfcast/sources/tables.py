"""A job's input tables, read from one or more folders."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import filesystem
from shelfcast.sources.csv_files import scan_csv
from shelfcast.sources.schemas import InputError, nan_to_null, table_schema
from shelfcast.sources.store import TableStore


class SourceTables:
    """Looks up tables by name: `tables["stores"]`.

    A table is `<name>.parquet` or `<name>.csv` (a file or a folder), or a table that another job
    published in the folder. With several folders, the first one containing the table takes
    precedence, so a job's output can override its inputs. Tables are returned with their declared
    schema and with NaN converted to null. Files are listed once per table, so all steps of a job
    see the same input.
    """

    def __init__(self, spark: SparkSession, folders: str | Sequence[str]):
        self.spark = spark
        folder_list = [folders] if isinstance(folders, str) else folders
        self.folders = [folder.rstrip("/") for folder in folder_list]
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._open(name), name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return self._holder(name) is not None

    def get(self, name: str) -> DataFrame | None:
        return self[name] if name in self else None

    def under(self, folder: str) -> "SourceTables":
        """Return a fresh view of these tables in which `folder` takes precedence."""
        return SourceTables(self.spark, [folder, *self.folders])

    def over(self, folder: str) -> "SourceTables":
        """Return a fresh view of these tables that falls back to `folder` for missing ones."""
        return SourceTables(self.spark, [*self.folders, folder])

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read `<name>.parquet`, or a table published in a single folder, as a file stream."""
        reader = self.spark.readStream.schema(table_schema(name)).options(**options)
        for folder in self.folders:
            if filesystem.exists(self.spark, f"{folder}/{name}.parquet"):
                # A glob pattern lets the path refer to a single file as well as a folder.
                pattern = f"{filesystem.escape_glob(folder)}/{{{name}.parquet}}"
                return nan_to_null(reader.parquet(pattern))
            store = TableStore(self.spark, folder)
            if store.has_table(name) and len(store.folders(name)) == 1:
                return nan_to_null(
                    reader.parquet(filesystem.escape_glob(store.location(name)))
                )
        raise InputError(
            f"Cannot follow '{name}': {self._places} has no {name}.parquet"
        )

    @property
    def _places(self) -> str:
        return " or ".join(self.folders)

    def _holder(self, name: str) -> str | None:
        for folder in self.folders:
            candidate_paths = (
                f"{folder}/{name}.{suffix}" for suffix in ("parquet", "csv")
            )
            path_exists = any(
                filesystem.exists(self.spark, path) for path in candidate_paths
            )
            if path_exists or TableStore(self.spark, folder).has_table(name):
                return folder
        return None

    def _open(self, name: str) -> DataFrame:
        folder = self._holder(name)
        if folder is None:
            raise InputError(f"Cannot load '{name}': it is not in {self._places}")
        stem = f"{folder}/{name}"
        try:
            if filesystem.exists(self.spark, f"{stem}.parquet"):
                return self.spark.read.parquet(f"{stem}.parquet")
            if filesystem.exists(self.spark, f"{stem}.csv"):
                return scan_csv(self.spark, f"{stem}.csv", table_schema(name))
            return TableStore(self.spark, folder).read(name)
        except (PySparkException, Py4JJavaError) as error:
            raise InputError(
                f"Cannot load '{name}': its files are unreadable"
            ) from error


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to the declared schema of table `name`, converting NaN to null."""
    schema = table_schema(name)
    missing_columns = [column for column in schema.names if column not in df.columns]
    if missing_columns:
        raise InputError(
            f"Cannot load '{name}': it has no column {', '.join(missing_columns)}"
        )
    return nan_to_null(
        df.select(*[F.col(field.name).cast(field.dataType) for field in schema])
    )
