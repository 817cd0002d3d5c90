"""Apply a small numerical routine to every row of a series table.

Spark handles the work that scales with the data: it aggregates sales records into daily series and
distributes them across the cluster. Each task then processes one array at a time, whose size is
bounded by the date range.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ERROR_COLUMNS = ("train_rmse", "train_mae", "test_rmse", "test_mae")
ERROR_SCHEMA = ", ".join(f"{name} double" for name in ERROR_COLUMNS)

_SERIES_PER_CHUNK = 128


def map_series(
    series: DataFrame,
    passthrough: Sequence[Column | str],
    inputs: Mapping[str, Column],
    func: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Call `func(**inputs)` per row and emit each yielded dict with the `passthrough` columns.

    Array inputs are passed as NumPy arrays with NaN for null. Fields missing from a dict are null.
    """
    selected = series.select(
        *passthrough, *[value.alias(f"_{name}") for name, value in inputs.items()]
    )
    input_names = list(inputs)
    n_passthrough = len(passthrough)
    result_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [*selected.schema.fields[:n_passthrough], *result_schema.fields]
    )
    result_arrow_schema = to_arrow_schema(result_schema)
    output_names = output_schema.names

    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        source_rows, results = [], []
        for row in range(chunk.num_rows):
            arguments = {
                name: _cell_to_argument(chunk[f"_{name}"][row]) for name in input_names
            }
            for result in func(**arguments):
                source_rows.append(row)
                results.append(result)
        indices = pa.array(source_rows, pa.int32())
        passthrough_arrays = [
            column.take(indices) for column in chunk.columns[:n_passthrough]
        ]
        result_arrays = pa.RecordBatch.from_pylist(
            results, schema=result_arrow_schema
        ).columns
        return pa.record_batch(
            [*passthrough_arrays, *result_arrays], names=output_names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SERIES_PER_CHUNK):
                yield process_chunk(batch.slice(start, _SERIES_PER_CHUNK))

    return selected.mapInArrow(process_batches, output_schema)


def error_scores(split: str, errors: np.ndarray) -> dict[str, float]:
    """Return `<split>_rmse` and `<split>_mae`, or an empty dict if `errors` is empty."""
    if not errors.size:
        return {}
    return {
        f"{split}_rmse": np.sqrt(np.mean(errors**2)),
        f"{split}_mae": np.mean(np.abs(errors)),
    }


def _cell_to_argument(cell: pa.Scalar) -> object:
    if isinstance(cell, pa.ListScalar):
        return cell.values.to_numpy(zero_copy_only=False)
    return cell.as_py()
