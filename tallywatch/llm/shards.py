"""Apply a Python function to one column in Arrow shards of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.llm.expressions import column

SHARD_SIZE = 1 << 21


def map_shards(
    df: DataFrame,
    input_col: Column,
    shard_fn: Callable[[pa.Array], Sequence],
    result_ddl: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``shard_fn`` to ``input_col``, returning one row per input row.

    The output contains ``passthrough_cols`` followed by the fields in ``result_ddl``.

    Args:
        input_col: a string, binary or array column without nulls.
        shard_fn: maps a shard of values to one list or Arrow array per result field. A shard holds
            about ``SHARD_SIZE`` bytes or elements, but a single value is never split.
        passthrough_cols: columns to pass through. A result field replaces a column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_df = df.select(
        *(
            column(name)
            for name in passthrough_cols
            if name.lower() not in result_schema.names
        )
    )
    output_schema = StructType([*passthrough_df.schema.fields, *result_schema.fields])
    output_names = output_schema.names
    result_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _split_into_shards(batch):
                *passthrough_arrays, values = shard.columns
                results = map(pa.array, shard_fn(values), result_types)
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_arrays, *results], output_names
                )

    inputs = df.select(
        *map(column, passthrough_df.columns), input_col.alias(result_schema.names[0])
    )
    return inputs.toDF(*(f"c{i}" for i in range(len(inputs.columns)))).mapInArrow(
        process_batches, output_schema
    )


def _split_into_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    values = batch.columns[-1]
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64)
    _, starts, counts = np.unique(
        end_offsets // SHARD_SIZE, return_index=True, return_counts=True
    )
    for start, count in zip(starts, counts):
        yield batch.slice(start, count)
