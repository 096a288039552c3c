"""Import and export tables as JSON Lines directories for use with document stores."""

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import TABLES


def write_documents(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON document per row, including null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_documents(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read JSON documents using the schema of ``table``, failing on malformed records."""
    return (
        spark.read.schema(TABLES[table].columns).option("mode", "FAILFAST").json(path)
    )
