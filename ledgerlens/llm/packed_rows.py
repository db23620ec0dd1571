"""Many rows of numbers in one value, so that a shuffle moves a fraction of their bytes.

Sorted keys take the bits of their differences, and repeated ones those of a
place in a list, which rows that move one by one cannot have.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def pack(columns: dict[str, np.ndarray | pa.Array], repeated: Sequence[str] = ()) -> bytes:
    """The columns as Parquet; 64-bit keys are stored as signed numbers. Columns in ``repeated`` have few different values."""
    signed = {k: pa.array(v.view(np.int64)) if isinstance(v, np.ndarray) and v.dtype == np.uint64 else pa.array(v) for k, v in columns.items()}
    table, encoding = pa.table(signed), {}
    for field in table.schema:
        nested = pa.types.is_list(field.type)
        if field.name not in repeated and pa.types.is_integer(field.type.value_type if nested else field.type):
            encoding[f"{field.name}.list.element" if nested else field.name] = "DELTA_BINARY_PACKED"
    out = pa.BufferOutputStream()
    pq.write_table(
        table, out, compression="zstd", use_dictionary=list(repeated), column_encoding=encoding, write_statistics=False, store_schema=False
    )
    return out.getvalue().to_pybytes()


def unpack(value: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(value.as_buffer())).read(use_threads=False)
