"""Running a function over the texts of a corpus, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a column hold about ``size`` bytes a part, one text at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def annotate(docs: DataFrame, compute: Callable[[], Callable[[list[str]], list]], fields: str, size: int = 1_000_000) -> DataFrame:
    """Add columns computed from ``text``: one column ``row`` with all of ``docs``, then ``fields``.

    ``compute`` is called once per task and returns a function from a list of texts
    to one list of values per field; missing texts come as empty ones. As the columns
    of ``docs`` stay in a struct, their names cannot clash with the new ones.
    """
    added = _parse_datatype_string(f"struct<{fields}>")
    schema = StructType([StructField("row", docs.schema), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds, function = [to_arrow_type(f.dataType) for f in added.fields], compute()
        for part in (p for batch in batches for p in slices(batch, 1, size)):
            values = function([t or "" for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(v, k) for v, k in zip(values, kinds))],
                                             names=schema.names)
        pa.default_memory_pool().release_unused()

    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text").cast("string")) \
        .mapInArrow(run, schema)
