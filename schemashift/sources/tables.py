"""Reading the source and target databases as DataFrames.

A "database" here is a folder of Parquet tables, one ``<name>.parquet``
per table, or a JDBC connection. Both give lazy DataFrames, so filters and
column selections made later reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

# The old-schema tables a migration reads.
SOURCE_TABLES = ("school", "teacher", "parent", "student", "class_register")
# The new-schema tables already loaded in the target.
TARGET_TABLES = ("target_users", "target_schools", "target_curriculums", "target_academic_years")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a database folder."""
    return spark.read.parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """Tables of one database folder, keyed by name, each read on first
    use. Opening a Parquet table runs a small job that reads its footer, so
    a job that never touches a table never pays for it."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str]) -> None:
        self._spark = spark
        self._root = root
        self._names = tuple(names)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self._spark, self._root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> Tables:
    """Several tables of one database folder, keyed by table name."""
    return Tables(spark, root, names)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table over JDBC, split into parallel range reads when a
    numeric partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
    mode: str = "append",
) -> None:
    """Append a DataFrame to a table over JDBC in batches of ``batch_size``
    rows, with at most ``num_partitions`` parallel connections."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
