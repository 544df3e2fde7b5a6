"""Python steps over Arrow batches as plain lists, one per column.

Unlike pandas columns, lists keep whole numbers exact beside nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, list]


def _batches(columns: Iterable[Columns], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for c in columns:
        n = len(next(iter(c.values())))
        yield pa.RecordBatch.from_pydict({f.name: c.get(f.name, [None] * n) for f in schema}, schema=schema)


def map_columns(df: DataFrame, body: Callable[[Iterator[Columns]], Iterable[Columns]], schema: str, rows: int = 1 << 20) -> DataFrame:
    """Run ``body`` over the batches of each partition, ``rows`` at most at a time; columns that it leaves out are null."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (b.slice(at, rows).to_pydict() for b in batches for at in range(0, max(1, b.num_rows), rows))

    return df.mapInArrow(lambda batches: _batches(body(parts(batches)), arrow), schema)


def map_group(groups: GroupedData, body: Callable[[Columns], Columns], schema: str) -> DataFrame:
    """Run ``body`` over each group; for groups of bounded size."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return groups.applyInArrow(lambda t: pa.Table.from_batches(_batches([body(t.to_pydict())], arrow), arrow), schema)
