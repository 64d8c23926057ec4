"""Keys: load order, dense surrogate ids, clash renaming and key remapping.

Two building blocks carry the ordered work without ever moving all rows
(or all rows of one hot value) into a single task:

* ``dense_rank`` gives rows 1..N in a total order. Rows are range
  partitioned on the order, written with their place (range bounds are
  sampled, so a recomputation could move rows), counted per partition, and numbered inside each partition plus the running total of
  the partitions before it. Only the per-partition counts (one row per
  partition) are combined centrally.
* ``number_within`` numbers the rows of each value group 0, 1, 2, ... by a
  unique rank. The rank is cut into fixed-size buckets so a value held by a
  third of all rows is spread over many tasks; per-bucket counts are then
  turned into offsets.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemashift.functions.cleanse import tag_address
from schemashift.session import written

DEFAULT_BUCKET_ROWS = 1 << 20


def _cols(spec: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def dense_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..N following ``order`` (which must be a total
    order, e.g. ending in a unique id). The result does not depend on the
    input's partitioning.

    One range shuffle sorts the rows, which are written with their
    ``monotonically_increasing_id``: the partition in the high bits, the
    position inside it in the low 33 bits. Only the row count of each
    partition (one number per partition, so bounded by the partition count)
    comes back to the driver, which turns them into the offsets every
    partition adds to its positions.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    placed = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    frozen = written(placed.withColumn("_row", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright("_row", 33)
    sizes = {r["_p"]: r["_n"] for r in frozen.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = [], 0
    for number in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(number, 0)
    if not offsets:
        return frozen.drop("_row").withColumn(rank_col, F.lit(None).cast("long"))
    position = F.col("_row") - F.shiftleft(part, 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    return frozen.withColumn(rank_col, (offset + position + 1).cast("long")).drop("_row")


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    out_col: str = "n",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out_col`` = 0, 1, 2, ... for the rows of each ``keys`` group in
    ``rank_col`` order (ranks must be unique). Rows with a NULL key get NULL.
    Hot groups are split into rank buckets of ``bucket_rows`` rows."""
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    nulls = df.where(null_key).withColumn(out_col, F.lit(None).cast("long"))
    live = df.where(~null_key).withColumn("_bucket", F.floor((F.col(rank_col) - 1) / F.lit(bucket_rows)))
    live = live.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(rank_col))
    )
    counts = live.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = counts.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    # Few groups reach into a second bucket, so this side is small.
    numbered = (
        live.join(before.where(F.col("_before") > 0), [*keys, "_bucket"], "left")
        .withColumn(out_col, (F.coalesce("_before", F.lit(0)) + F.col("_local") - 1).cast("long"))
        .drop("_bucket", "_local", "_before")
    )
    return numbered.unionByName(nulls)


def left_join_present(df: DataFrame, other: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Left outer equi-join in which rows whose key is NULL skip the join.

    A NULL key never matches, but in a shuffled join every NULL key hashes
    to the same partition; when most rows have no key (students have no
    email or phone) that one task would get them all. Those rows are
    passed around the join instead and get NULLs for ``other``'s columns.
    """
    present = df.where(F.col(left_col).isNotNull())
    absent = df.where(F.col(left_col).isNull())
    joined = present.join(other, F.col(left_col) == F.col(right_col), "left")
    return joined.unionByName(absent, allowMissingColumns=True)


def flag_in(df: DataFrame, col: str, values: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add a boolean ``out_col``: does ``values.value_col`` hold ``df.col``
    exactly? NULL never matches."""
    distinct = values.where(F.col(value_col).isNotNull()).select(F.col(value_col).alias("_v")).distinct()
    return (
        left_join_present(df, distinct.withColumn("_hit", F.lit(True)), col, "_v")
        .withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_v", "_hit")
    )


def exists_in_target(values: DataFrame, value_col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Distinct non-NULL values with ``in_target``: an exact, case-sensitive
    match in the target column."""
    distinct = values.where(F.col(value_col).isNotNull()).select(F.col(value_col).alias("value")).distinct()
    return flag_in(distinct, "value", target, target_col, "in_target")


def flag_held(rows: DataFrame, value_col: str, held: DataFrame, held_col: str, out_col: str, scope: Sequence[str] = ()) -> DataFrame:
    """Add a boolean ``out_col``: does ``held`` hold this row's value within
    the same ``scope`` columns? NULL never matches, and rows without a
    value skip the join (in a shuffled join they would all meet in one
    task)."""
    scope = list(scope)
    values = held.where(F.col(held_col).isNotNull()).select(*scope, F.col(held_col).alias(value_col)).distinct()
    present = rows.where(F.col(value_col).isNotNull())
    joined = present.join(values.withColumn("_hit", F.lit(True)), [*scope, value_col], "left")
    out = joined.unionByName(rows.where(F.col(value_col).isNull()), allowMissingColumns=True)
    return out.withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def uniquify(
    rows: DataFrame,
    value_col: str,
    rank_col: str,
    held: DataFrame,
    held_col: str,
    render: Callable[[Column, Column], Column],
    out_col: str,
    max_rounds: int | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Make ``value_col`` unique across ``rows`` and the ``held`` values.

    Holders of a value are numbered in ``rank_col`` order from 0, plus 1
    when ``held`` already has the value; number 0 keeps the value and
    number n > 0 becomes ``render(value, n)``. Held values and first holders
    always win: a rendered value that still clashes (with a held value, a
    kept value or an earlier rendered value) takes the next unused number
    for its original value, until nothing clashes. Moved numbers only grow
    and the taken values are finite, so the rounds end; ``max_rounds`` only
    bounds them when given. NULL stays NULL. Adds ``out_col`` and
    ``<out_col>_n`` (the number used).

    ``scope`` columns (present in ``rows`` and ``held``) split the values
    into separate name spaces that are renamed side by side in the same
    shuffles, e.g. emails and phones stacked with a ``kind`` column. A row
    is identified by its scope and ``rank_col``.
    """
    n_col = f"{out_col}_n"
    scope = list(scope)
    ident = [*scope, rank_col]
    flagged = flag_held(rows, value_col, held, held_col, "_held", scope)
    numbered = number_within(flagged, [*scope, value_col], rank_col, "_n0")
    state = numbered.withColumn(
        n_col, F.when(F.col(value_col).isNotNull(), F.col("_n0") + F.col("_held").cast("long"))
    ).drop("_n0", "_held")

    def rendered(df: DataFrame) -> DataFrame:
        v = F.col(value_col)
        n = F.col(n_col)
        return df.withColumn(out_col, F.when(n == 0, v).when(n > 0, render(v, n)))

    state = written(rendered(state), "numbered-values")
    given = F.coalesce(F.col(n_col) > 0, F.lit(False))
    # Only generated values ever change. After the first round, only those that
    # just did can clash with a taken value or with another one.
    kept, generated = state.where(~given), state.where(given)
    taken = held.select(*scope, F.col(held_col).alias(out_col)).unionByName(kept.select(*scope, out_col))
    taken = written(taken.where(F.col(out_col).isNotNull()).distinct(), "taken-values")
    new, alike = generated, generated
    for _ in range(max_rounds) if max_rounds is not None else itertools.count():
        hit_taken = new.join(taken, [*scope, out_col], "left_semi").select(*ident)
        later_copy = (
            alike.withColumn("_k", F.row_number().over(Window.partitionBy(*scope, out_col).orderBy(rank_col)))
            .where(F.col("_k") > 1)
            .select(*ident)
        )
        clashes = written(hit_taken.unionByName(later_copy).distinct(), "clashing-values")
        if clashes.isEmpty():
            return kept.unionByName(generated)
        moving = generated.join(clashes, ident, "left_semi")
        groups = moving.select(*scope, value_col).distinct()
        top = generated.join(groups, [*scope, value_col], "left_semi").groupBy(*scope, value_col).agg(F.max(n_col).alias("_top"))
        place = F.row_number().over(Window.partitionBy(*scope, value_col).orderBy(rank_col))
        moved = moving.join(top, [*scope, value_col]).withColumn(n_col, (F.col("_top") + place).cast("long"))
        new = written(rendered(moved).select(*state.columns), "moved-values")
        generated = written(generated.join(clashes, ident, "left_anti").unionByName(new), "generated-values")
        alike = generated.join(new.select(*scope, out_col).distinct(), [*scope, out_col], "left_semi")
    raise RuntimeError(f"values of {value_col} still clash after {max_rounds} renaming rounds")


def email_tagger(type_col: str) -> Callable[[Column, Column], Column]:
    """Render clash n of an address as local+<lower-cased type><n>@domain."""
    return lambda v, n: tag_address(v, F.concat(F.lit("+"), F.lower(F.col(type_col)), n.cast("string")))


def counter_suffix(v: Column, n: Column) -> Column:
    """Render clash n of a value as the value followed by the decimal n."""
    return F.concat(v, n.cast("string"))


def rename_in_order(
    rows: DataFrame,
    rank_col: str,
    choices: Sequence[Column],
    held: DataFrame,
    held_col: str,
    out_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Give each row, in ``rank_col`` order, the first of its ``choices`` that
    neither ``held`` nor the final value of an earlier row has; the last
    choice is taken in any case. NULL stays NULL. Returns the ``scope``
    columns, ``rank_col`` and ``out_col``; ``scope`` splits the values into
    name spaces of their own.

    All rows are settled together: each round compares the choices with the
    finals of the round before, until none changes. Only a value that one
    row was given and a later row had from the start takes another round.
    """
    ident, last = [*scope, rank_col], len(choices) - 1
    options = F.array(*[F.struct(F.lit(i).alias("choice"), c.alias("value")) for i, c in enumerate(choices)])
    taken = held.where(F.col(held_col).isNotNull()).select(*scope, F.col(held_col).alias("value"), F.lit(True).alias("_held")).distinct()
    offered = rows.select(*ident, F.explode(options).alias("_o")).select(*ident, "_o.*").where(F.col("value").isNotNull())
    offered = offered.join(taken, [*scope, "value"], "left").checkpoint(eager=True)
    final = offered.where(F.col("choice") == 0)
    while True:
        earliest = final.groupBy(*scope, "value").agg(F.min(rank_col).alias("_first"))
        free = F.col("_held").isNull() & (F.col("_first").isNull() | (F.col("_first") >= F.col(rank_col)))
        allowed = offered.join(earliest, [*scope, "value"], "left").where(free | (F.col("choice") == last))
        settled = allowed.groupBy(*ident).agg(F.min(F.struct("choice", "value")).alias("_o")).select(*ident, "_o.*").checkpoint(eager=True)
        if settled.select(*ident, "choice").exceptAll(final.select(*ident, "choice")).isEmpty():
            return settled.select(*ident, F.col("value").alias(out_col))
        final = settled


def remap_foreign_key(
    children: DataFrame,
    fk_col: str,
    crosswalk: DataFrame,
    source_col: str = "source_id",
    target_col: str = "target_id",
) -> DataFrame:
    """Swap an old key for the new one. Adds ``outcome`` (missing_id when the
    key is NULL or empty, mapped when the crosswalk has it, else unmapped)
    and ``new_<fk_col>`` (the new key when mapped)."""
    mapping = crosswalk.select(F.col(source_col).alias("_old"), F.col(target_col).alias("_new"))
    joined = left_join_present(children, mapping, fk_col, "_old")
    fk = F.col(fk_col)
    return joined.withColumn(
        "outcome",
        F.when(fk.isNull() | (fk == ""), "missing_id").when(F.col("_old").isNotNull(), "mapped").otherwise("unmapped"),
    ).withColumnRenamed("_new", f"new_{fk_col}").drop("_old")
