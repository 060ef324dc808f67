"""Python work on text columns, one small Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows handled together: bounds what a Python worker holds besides its input.
ROWS_TOGETHER = 500

Texts = list[str | None]


def add_text_columns(
    rows: DataFrame,
    columns: str,
    start: Callable[[], Callable[[Texts], Sequence[Sequence]]],
    text: str = "text",
) -> DataFrame:
    """Add columns that Python derives from a text column.

    ``columns`` declares them, for example ``"n_words long"``. ``start`` runs once per task
    and returns a function from a list of texts to one list or array for each column. All
    rows and the other columns stay as they are; columns with a declared name are replaced.
    """
    added = StructType.fromDDL(columns)
    kept = rows.drop(*(name for name in added.names if name.lower() != text.lower()))
    types = [field.type for field in to_arrow_schema(added)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(at, ROWS_TOGETHER)
                values = derive(part.column(part.schema.get_field_index(text)).to_pylist())
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, type=kind) for v, kind in zip(values, types)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *arrays], names=[*part.schema.names, *added.names]
                )

    return kept.mapInArrow(work, StructType([*kept.schema.fields, *added.fields]))
