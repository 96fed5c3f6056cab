"""Vectorised byte n-grams, and running Python over texts in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from quarry.llm.common import free_names
from quarry.session import ship_package

#: Odd multipliers, one for each byte of an n-gram.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], dtype=np.uint32)
CHUNK_BYTES = 1 << 20
SLICE_ROWS = 512


def gram_hashes(text: str, n: int, drop: bytes = b"") -> Iterator[np.ndarray]:
    """32-bit hashes of all byte n-grams of the lower-cased text without the bytes ``drop``, a chunk
    of the text at a time."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace").translate(None, drop), dtype=np.uint8)
    for start in range(0, max(len(data) - n + 1, 0), CHUNK_BYTES):
        part = data[start:start + CHUNK_BYTES + n - 1].astype(np.uint32)
        size = len(part) - n + 1
        out = part[:size] * MIX[0]
        for i in range(1, n):
            out += part[i:i + size] * MIX[i]
        out ^= out >> np.uint32(15)
        yield out * MIX[1]


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut small enough for Python copies of their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def light_slices(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to at most about ``size`` bytes, and one row at least, however long the texts are."""
    for batch in slices(batches):
        if batch.nbytes <= size or batch.num_rows == 1:
            yield batch
        else:
            half = batch.num_rows // 2
            yield from light_slices([batch.slice(0, half), batch.slice(half)], size)


def add_columns(docs: DataFrame, fields: StructType, make: Callable[[], Callable], inputs: Sequence[str] = ("text",),
                keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with new ones that Python derives from ``inputs``.

    ``make()`` runs once per task and returns a function from lists of input values to one list per
    new field. A new column whose name is taken gets underscores after it.
    """
    ship_package(docs.sparkSession)
    kept = list(docs.columns if keep is None else keep)
    source = docs.select(*dict.fromkeys([*kept, *inputs]))
    names = free_names(docs.select(*kept), *fields.names)
    schema = StructType([docs.schema[c] for c in kept]
                        + [StructField(n, f.dataType, f.nullable) for n, f in zip(names, fields)])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        derive, types = make(), [to_arrow_type(f.dataType) for f in fields]
        for batch in slices(batches):
            new = derive(*[batch.column(c).to_pylist() for c in inputs])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(v, type=t) for v, t in zip(new, types)], names=schema.names)

    return source.mapInArrow(run, schema)


def fit_in_task(sample: DataFrame, fit: Callable[[list[dict]], bytes]) -> bytes:
    """Train on a bounded sample in one task; only the finished model reaches the driver."""
    ship_package(sample.sparkSession)

    def run(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([fit(rows)], type=pa.binary())], names=["model"])

    schema = StructType([StructField("model", BinaryType())])
    model = sample.repartition(1).mapInArrow(run, schema).first()  # no row if Spark sees that the sample is empty
    return bytes(model[0]) if model else fit([])
