"""Resolve a job's input tables and publish its output tables."""

from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from marquee.runtime import run_concurrently, new_scratch_path
from marquee.schemas import TABLES
from marquee.sources.files import Location
from marquee.sources.tables import Table

# One input location, or several that are searched in order.
Inputs = str | Sequence[str]

FILE_FORMATS = ("parquet", "orc", "json")


class Warehouse:
    """A set of input locations and an output location whose tables take precedence over them.

    An input contains files or directories named like ``ratings.parquet``, or tables published by
    another job. Once a table is published to the output, all jobs sharing that output read it from
    there, so jobs can be chained. Without an output location, results go to scratch space.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs, output: str | None = None):
        self.spark = spark
        paths = inputs if isinstance(inputs, list | tuple) else [inputs]
        self.inputs = [Location(spark, path) for path in paths]
        self.output = Location(spark, output or new_scratch_path(spark, "output"))
        # Cache loads so that plain files are listed once per job rather than once per micro-batch.
        self._load = cache(lambda *load_args: spark.read.load(*load_args))

    @property
    def locations(self) -> list[str]:
        """The input paths for a downstream job: this job's output, followed by its inputs."""
        return [location.path for location in (self.output, *self.inputs)]

    def table(self, name: str) -> Table:
        """Return the named table in the output location."""
        return Table(self.spark, f"{self.output.path}/{name}", TABLES[name])

    def find(self, name: str) -> DataFrame | None:
        """Read a table with its declared schema, or return None if it does not exist."""
        return self._first_in([self.output, *self.inputs], name)

    def read(self, name: str, view: str | None = None) -> DataFrame:
        """Read a required table, optionally registering it as a temporary view."""
        df = self._required(self.find(name), name)
        if view:
            df.createOrReplaceTempView(view)
        return df

    def starting_rows(self, name: str) -> DataFrame:
        """Read a table from the inputs only: a stream's initial snapshot, even after a restart."""
        if any(self.output.is_same(location) for location in self.inputs):
            raise ValueError("This job needs an output location other than its inputs.")
        return self._required(self._first_in(self.inputs, name), name)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table and return the stored rows."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several output tables concurrently."""
        writes = [
            partial(self.table(name).overwrite, df) for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def started_from(self, name: str, initial_df: DataFrame) -> Table:
        """Return an output table for incremental updates, seeded with ``initial_df`` if new."""
        table = self.table(name)
        if not table.exists():
            table.overwrite(initial_df)
        return table

    def _first_in(self, locations: Sequence[Location], name: str) -> DataFrame | None:
        for location in locations:
            table = Table(self.spark, f"{location.path}/{name}", TABLES[name])
            if table.exists():
                return table.read()
            for file_format in FILE_FORMATS:
                if (source := location / f"{name}.{file_format}").exists():
                    return self._load(source.path, file_format, TABLES[name].columns)
        return None

    def _required(self, df: DataFrame | None, name: str) -> DataFrame:
        if df is None:
            searched_paths = ", ".join(location.path for location in self.inputs)
            raise FileNotFoundError(f"There is no table {name} in {searched_paths}")
        return df
