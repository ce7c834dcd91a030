"""Row-wise flat map that emits Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
ROW_BYTES = 512


def flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``func`` with each row's ``input_cols`` values and return one row per tuple it yields.

    The result has the ``keep`` columns (all by default), followed by the columns in ``output_ddl``.
    A UDF would return a whole batch's output at once, which is too large when one short row expands to a file.
    """
    keep, output_type = (
        rows.columns if keep is None else list(keep)
    ), StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(output_type)
    column_names = [*keep, *output_type.names]

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], output_rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough = [batch[name].take(source_indices) for name in keep]
        return pa.record_batch(
            passthrough + pa.array(output_rows, arrow_type).flatten(), column_names
        )

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices = []
            output_rows = []
            buffered_bytes = 0
            for index, values in enumerate(zip(*(batch[name] for name in input_cols))):
                for row in func(*(value.as_py() for value in values)):
                    source_indices.append(index)
                    output_rows.append(row)
                    buffered_bytes += ROW_BYTES + sum(
                        len(value) for value in row if isinstance(value, str | bytes)
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_batch(batch, source_indices, output_rows)
                        source_indices = []
                        output_rows = []
                        buffered_bytes = 0
            if output_rows:
                yield build_batch(batch, source_indices, output_rows)

    schema = StructType([*(rows.schema[name] for name in keep), *output_type])
    return rows.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        expand_batches, schema
    )
