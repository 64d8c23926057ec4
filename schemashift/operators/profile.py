"""Profiling jobs: what is in a database before and after a migration.

Each job is one declarative plan. Counting several tables is a union of
global aggregates, so all counts run as one Spark job; conditional counts
over one table share a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schemashift.functions.cleanse import is_missing


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def is_active(flag: str = "isDeleted") -> Column:
    """Not soft-deleted: the flag is false. A NULL flag is not active."""
    return F.col(flag) == F.lit(False)


def extract_active(df: DataFrame, columns: Sequence[str], flag: str = "isDeleted") -> DataFrame:
    """Listed columns of the rows that are not soft-deleted, unchanged."""
    return df.where(is_active(flag)).select(*columns)


def table_scan(df: DataFrame, predicate: Column | str | None = None, limit: int = 0) -> DataFrame:
    """A table with an optional predicate and row limit; 0 means no limit."""
    out = df if predicate is None else df.where(predicate)
    return out.limit(limit) if limit > 0 else out


def query_source(spark: SparkSession, statement: str, args: Mapping[str, object], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run a parameterised statement. Tables are referenced as ``{name}``
    and parameters as ``:name``; parameter values are bound, never spliced
    into the text."""
    return spark.sql(statement, args=dict(args), **dict(tables))


def table_census(tables: Mapping[str, DataFrame], database: str) -> DataFrame:
    """One row per table: database, table_name, row_count (stored rows)."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(database).alias("database"), F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def status_profile(tables: Mapping[str, DataFrame], flag: str = "isDeleted") -> DataFrame:
    """Total, active (flag false) and deleted (flag true) rows per table.
    A NULL flag counts only in the total."""
    return _union_all(
        [
            df.agg(
                F.count(F.lit(1)).alias("total"),
                F.count_if(F.col(flag) == F.lit(False)).alias("active"),
                F.count_if(F.col(flag) == F.lit(True)).alias("deleted"),
            ).select(F.lit(name).alias("table_name"), "total", "active", "deleted")
            for name, df in tables.items()
        ]
    )


def completeness_profile(df: DataFrame, columns: Sequence[str], flag: str = "isDeleted") -> DataFrame:
    """For active rows: per column, how many are neither NULL nor empty
    (white space counts as present), and that share as a percentage."""
    counts = df.where(is_active(flag)).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(~is_missing(F.col(c))).alias(f"p{i}") for i, c in enumerate(columns)],
    )
    stacked = counts.select(
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("present")) for i, c in enumerate(columns)])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("total").cast("long").alias("total"),
        F.col("s.present").cast("long").alias("present"),
        pct(F.col("s.present"), F.col("total")).alias("pct"),
    )


def fk_coverage(
    children: Mapping[str, DataFrame],
    parent: DataFrame,
    fk: str = "schoolId",
    key: str = "id",
    flag: str = "isDeleted",
) -> DataFrame:
    """Per child entity, over active rows: total, with a key, with a key
    that names an active parent, orphans (total minus valid) and the two
    percentages."""
    stacked = _union_all(
        [df.where(is_active(flag)).select(F.lit(name).alias("entity"), F.col(fk).alias("_fk")) for name, df in children.items()]
    )
    # Counted per key first: the join then sees one row per key and entity,
    # however many rows a single key has.
    counts = stacked.groupBy("entity", "_fk").agg(F.count(F.lit(1)).alias("_n"))
    live_keys = parent.where(is_active(flag)).select(F.col(key).alias("_key"))
    joined = counts.join(live_keys, F.col("_fk") == F.col("_key"), "left")
    per = joined.groupBy("entity").agg(
        F.sum("_n").alias("total"),
        F.sum(F.when(F.col("_fk").isNotNull(), F.col("_n"))).alias("with_school"),
        F.sum(F.when(F.col("_key").isNotNull(), F.col("_n"))).alias("valid_school"),
    )
    # Every entity appears, with zeros when it has no active rows; the
    # entity list is a parameter of a handful of names.
    names = stacked.sparkSession.createDataFrame([(n,) for n in children], "entity string")
    agg = F.broadcast(names).join(per, "entity", "left").select(
        "entity", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("total", "with_school", "valid_school")]
    )
    return agg.select(
        "entity",
        F.col("total").cast("long"),
        F.col("with_school").cast("long"),
        F.col("valid_school").cast("long"),
        (F.col("total") - F.col("valid_school")).cast("long").alias("orphaned"),
        pct(F.col("with_school"), F.col("total")).alias("with_school_pct"),
        pct(F.col("valid_school"), F.col("total")).alias("valid_school_pct"),
    )


def volume_estimate(children: Mapping[str, DataFrame], flag: str = "isDeleted", total_label: str = "Total") -> DataFrame:
    """Active rows per entity plus a total row: the users a load creates."""
    per = _union_all(
        [df.where(is_active(flag)).agg(F.count(F.lit(1)).alias("records")).select(F.lit(n).alias("entity"), "records") for n, df in children.items()]
    )
    total = per.agg(F.sum("records").alias("records")).select(F.lit(total_label).alias("entity"), "records")
    return per.unionByName(total).select("entity", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))


def role_distribution(users: DataFrame, type_col: str = "type") -> DataFrame:
    """Users per type, largest first, ties by type."""
    return (
        users.groupBy(F.col(type_col).alias("type"))
        .agg(F.count(F.lit(1)).cast("long").alias("user_count"))
        .orderBy(F.desc("user_count"), F.asc_nulls_last("type"))
    )


def role_counts(users: DataFrame, roles: Sequence[str], type_col: str = "type") -> DataFrame:
    """Users holding each listed role (roles derived from the type column);
    0 for roles nobody holds."""
    spark = users.sparkSession
    wanted = spark.createDataFrame([(r,) for r in roles], "role string")
    counts = users.where(F.col(type_col).isin(*roles)).groupBy(F.col(type_col).alias("role")).agg(F.count(F.lit(1)).alias("_n"))
    # The role list is a parameter of a handful of names.
    return F.broadcast(wanted).join(counts, "role", "left").select(
        "role", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("user_count")
    )


def table_set_diff(source_census: DataFrame, target_census: DataFrame, target_prefix: str = "target_") -> DataFrame:
    """Classify table names as source-only, target-only or common (target
    names compared with ``target_prefix`` removed), with both counts."""
    src = source_census.select(F.col("table_name"), F.col("row_count").alias("source_rows"))
    tgt = target_census.select(
        F.when(F.col("table_name").startswith(target_prefix), F.expr(f"substring(table_name, {len(target_prefix) + 1})"))
        .otherwise(F.col("table_name"))
        .alias("table_name"),
        F.col("row_count").alias("target_rows"),
    )
    joined = src.join(tgt, "table_name", "full_outer")
    return joined.select(
        "table_name",
        F.when(F.col("source_rows").isNull(), "target_only").when(F.col("target_rows").isNull(), "source_only").otherwise("common").alias("side"),
        F.col("source_rows").cast("long"),
        F.col("target_rows").cast("long"),
    )


def sample_rows(tables: Mapping[str, DataFrame], n: int = 1000, key: str = "id") -> DataFrame:
    """Up to ``n`` rows per non-empty table in key order, with position and
    the table's full row count. The top-n is taken per partition and then
    merged, so no table is sorted as a whole."""
    parts = []
    for name, df in tables.items():
        total = df.agg(F.count(F.lit(1))).scalar()
        top = df.select(F.col(key).alias("row_key")).orderBy(F.asc_nulls_last("row_key")).limit(n)
        # At most n rows reach this window.
        positioned = top.withColumn("position", F.row_number().over(Window.orderBy(F.asc_nulls_last("row_key"))))
        parts.append(
            positioned.select(F.lit(name).alias("table_name"), "position", F.col("row_key").cast("string"), total.cast("long").alias("table_rows"))
        )
    return _union_all(parts)


def sampled_table(df: DataFrame, n: int = 1000, key: str = "id") -> DataFrame:
    """The first ``n`` rows of a table in key order, all columns, with
    their 1-based ``_position``."""
    top = df.orderBy(F.asc_nulls_last(key)).limit(n)
    return top.withColumn("_position", F.row_number().over(Window.orderBy(F.asc_nulls_last(key))))
