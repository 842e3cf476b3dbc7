"""Storage access for a job: resolves input tables by name and manages the output directory."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweave.config import Config
from riskweave.errors import ConfigError, NotFoundError
from riskweave.folders import exists, qualify_path
from riskweave.scratch import new_scratch_path
from riskweave.sources.csv_files import read_lines
from riskweave.sources.tables import Table, read_folder

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"


def read_location(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``catalog:<qualified name>``, or a Parquet file or directory.

    If ``schema`` is given, the result has exactly its columns, and those missing from the table are null.
    """
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
        return df.to(schema) if schema else df
    return read_folder(spark, location, schema)


class Workspace:
    """Reads from ``source`` and writes to ``config.output_dir``.

    ``source`` is a directory containing ``<name>.parquet`` or ``<name>`` for each table, or ``catalog:<schema>``. It is
    never written to. A table in the output directory takes precedence over the source table of the same name, so jobs
    that share an output directory read each other's results.
    """

    def __init__(self, spark: SparkSession, source: str, config: Config) -> None:
        self.spark = spark
        self.source = (
            source
            if str(source).startswith(CATALOG_PREFIX)
            else qualify_path(spark, str(source))
        )
        self.config = config
        self._tables: dict[str, Table] = {}
        self._originals: dict[str, DataFrame] = {}
        if config.output_dir and self.output_dir == self.source:
            raise ConfigError("output_dir must differ from the source")

    @cached_property
    def output_dir(self) -> str:
        """The configured output directory, or a new scratch path chosen on first access."""
        if self.config.output_dir:
            return qualify_path(self.spark, self.config.output_dir)
        scratch_dir = new_scratch_path(self.spark, "run")
        log.info("no output_dir is set, so this run writes to %s", scratch_dir)
        return scratch_dir

    def addresses(self, name: str) -> list[str]:
        """Return the table's existing locations, output before source, in the format ``read_location`` accepts."""
        locations = []
        if self.has_written(name):
            locations.append(self.table(name).path)
        if source_location := self._source_address(name):
            locations.append(source_location)
        return locations

    def address(self, name: str) -> str:
        """Return the location that the named table is read from."""
        if locations := self.addresses(name):
            return locations[0]
        raise NotFoundError(f"there is no table {name} in {self.source}")

    def read(self, name: str) -> DataFrame:
        """Read the named table. Source files are listed only once, so a job never sees rows that arrive mid-run."""
        return (
            self.table(name).read()
            if self.has_written(name)
            else self.read_original(name)
        )

    def read_original(self, name: str) -> DataFrame:
        """Read the named table from the source, ignoring the output directory."""
        if name not in self._originals:
            if not (location := self._source_address(name)):
                raise NotFoundError(f"there is no table {name} in {self.source}")
            self._originals[name] = read_location(self.spark, location)
        return self._originals[name]

    def read_sets(self) -> tuple[DataFrame, DataFrame]:
        """Read the train and test tables."""
        return self.read(self.config.tables.train), self.read(self.config.tables.test)

    def read_delivered_lines(self) -> DataFrame:
        """Read raw lines from the CSV files in ``config.csv_dir`` if it is set, otherwise from the lines table."""
        if self.config.csv_dir:
            return read_lines(self.spark, self.config.csv_dir)
        return self.read(self.config.tables.lines)

    def has_written(self, name: str) -> bool:
        """Return whether the named table exists in the output directory."""
        return (
            bool(self.config.output_dir or name in self._tables)
            and self.table(name).exists()
        )

    def table(self, name: str) -> Table:
        """Return the named output table, which may not exist yet."""
        return self._tables.setdefault(
            name, Table(self.spark, f"{self.output_dir}/{name}")
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the named output table and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def _source_address(self, name: str) -> str | None:
        if self.source.startswith(CATALOG_PREFIX):
            location = f"{self.source}.{name}"
            return (
                location
                if self.spark.catalog.tableExists(location.removeprefix(CATALOG_PREFIX))
                else None
            )
        paths = (f"{self.source}/{name}.parquet", f"{self.source}/{name}")
        return next((path for path in paths if exists(self.spark, path)), None)
