"""Global ranks without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to one
task. :func:`global_row_number` gets the same numbers in a distributed way:
range-partition on the sort key, sort inside each partition, number rows
locally, and add the sizes of all earlier partitions. Only one number per
partition reaches the small offset table, so nothing large passes through one
task or the driver.

The numbered partitions are checkpointed before they are read twice (once for
the partition sizes, once for the rows). Range boundaries come from sampling,
and a second, independent sampling of re-shuffled input could draw different
boundaries; reading one materialised copy keeps sizes and rows consistent, and
survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.sources.workspace import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row index in its low 33 bits


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    num_partitions: int | None = None,
    split_ties: bool = True,
    group: Sequence[str] = (),
) -> DataFrame:
    """Append ``name``: the 1-based position of each row in ``order`` (within its ``group``, if given).

    ``split_ties`` adds the row's position in its input partition as a last
    key, so that a block of identical rows (which range partitioning would
    otherwise send to one task) is spread over several partitions. That
    position is stable when the input is a file scan or a checkpoint.
    """
    work = df
    if split_ties:
        work = work.withColumn("__tie", F.monotonically_increasing_id())
        order = list(order) + [F.col("__tie").asc()]
    keys = [F.col(g) for g in group] + [_as_column(c) for c in order]
    ranged = work.repartitionByRange(num_partitions or default_partitions(df), *keys).sortWithinPartitions(*keys)
    placed = cut_lineage(ranged.withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", _LOCAL_BITS)
    if group:
        return _number_in_groups(placed.withColumn("__range", part), name, group).drop("__at", "__tie", "__range")
    sizes = placed.groupBy(part.alias("__part")).count()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sizes.select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    local = F.col("__at").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) + 1
    out = placed.join(F.broadcast(offsets), part == F.col("__part"))
    return out.withColumn(name, F.col("__offset") + local).drop("__at", "__tie", "__part", "__offset")


def _number_in_groups(placed: DataFrame, name: str, group: Sequence[str]) -> DataFrame:
    """Number the rows of each group in the order of ``__at``; a group may reach over many ranges.

    Only one row per group and range is summed up and joined back, on both, so that no task gets a whole group.
    """
    keys = [F.col(g).alias(f"__g{i}") for i, g in enumerate(group)]
    counts = placed.groupBy(F.col("__range").alias("__of_range"), *keys).agg(F.count("*").alias("__c"), F.min("__at").alias("__first"))
    names = [f"__g{i}" for i in range(len(group))]
    before = Window.partitionBy(*names).orderBy("__of_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__of_range", *names, (F.coalesce(F.sum("__c").over(before), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    same = F.col("__range") == F.col("__of_range")
    for g, n in zip(group, names):
        same &= F.col(g).eqNullSafe(F.col(n))
    return placed.join(starts, same).withColumn(name, F.col("__at") + F.col("__shift")).drop("__of_range", "__shift", *names)


def ranked_report(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with a leading 1-based ``rank_name`` in ``order``, computed with :func:`global_row_number`."""
    cols = list(columns) if columns is not None else list(df.columns)
    ranked = global_row_number(df, order, rank_name, split_ties=False)
    return ranked.select(rank_name, *cols)


def _local_sums(weight: str, result_type: str):
    """``mapInPandas`` body: running sum of ``weight`` inside one sorted range, restarting per group.

    Rows arrive sorted by (group, order), so a group occupies consecutive rows
    and only the first group of a batch can continue from the previous batch.
    ``__gkey`` identifies the group of each row.
    """
    import numpy as np

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        last_key, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["__gkey"].to_numpy()
            w = pdf[weight].fillna(0).to_numpy()
            starts = np.empty(len(keys), dtype=bool)
            starts[0] = True
            starts[1:] = keys[1:] != keys[:-1]
            run_id = np.cumsum(starts) - 1
            total = np.cumsum(w)
            base = (total - w)[starts]
            local = total - base[run_id]
            if last_key is not None and keys[0] == last_key:
                local[run_id == 0] += carry
            last_key, carry = keys[-1], local[-1]
            yield pdf.assign(__part=np.int32(part), __local=local.astype(result_type))

    return run


def global_running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    weight: str,
    name: str,
    num_partitions: int | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Append ``name``: the sum of ``weight`` over this row and every earlier row in ``order``.

    With ``group`` the sum restarts for each group. The rows are range
    partitioned on (group, order) and sorted inside each range; one
    vectorised pass per range (``mapInPandas``) adds the running sum within the
    range, and the result is checkpointed. The totals of the earlier ranges of
    the same group come from the small table of range totals. Only the range
    partitioning shuffles the rows.
    """
    spark_partitions = num_partitions or default_partitions(df)
    groups = [F.col(g) for g in group]
    keys = [_as_column(c) for c in order]
    gkey = F.xxhash64(*groups) if group else F.lit(0).cast("long")
    kind = "long" if dict(df.dtypes)[weight] in ("int", "bigint", "smallint", "tinyint") else "double"
    ranged = (
        df.withColumn("__gkey", gkey)
        .repartitionByRange(spark_partitions, *groups, *keys)
        .sortWithinPartitions(*groups, *keys)
    )
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField("__part", T.IntegerType()), T.StructField("__local", T.LongType() if kind == "long" else T.DoubleType())]
    )
    local = cut_lineage(ranged.mapInPandas(_local_sums(weight, "int64" if kind == "long" else "float64"), schema))
    totals = local.groupBy("__part", *groups).agg(F.sum(weight).alias("__n"))
    # At most (ranges + groups) rows: each range holds a contiguous run of groups.
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", *groups, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # Only a group that began in an earlier range has an offset: at most one row per range.
    offsets = offsets.where("__offset <> 0")
    keys_join = [local["__part"] == offsets["__part"]] + [local[g].eqNullSafe(offsets[g]) for g in group]
    cond = keys_join[0]
    for c in keys_join[1:]:
        cond = cond & c
    out = local.join(F.broadcast(offsets), cond, "left").select(
        local["*"], (F.coalesce(offsets["__offset"], F.lit(0)) + local["__local"]).alias(name)
    )
    return out.drop("__part", "__local", "__gkey")
