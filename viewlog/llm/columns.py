"""Adding columns that Arrow functions compute from a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.llm.text_arrays import SLICE_BYTES, slices

_TEXT = "__text__"


def quoted(name: str):
    """Column ``name`` taken literally, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, new: Sequence[str]) -> list[str]:
    """Columns of ``df`` that no name in ``new`` replaces; names match as Spark matches them, without case."""
    taken = {n.lower() for n in new}
    return [c for c in df.columns if c.lower() not in taken]


def dealt_anew(column: str):
    """The whole number in ``column`` as a new expression, so that a join on it shuffles its side once more.

    Spark splits a frequent key of one join input only if both inputs come
    straight from a shuffle, not from grouping or joining by the same key.
    """
    return (F.col(column) + F.lit(0)).alias(column)


def add_text_columns(df: DataFrame, text: str, schema: str, start: Callable[[], Callable],
                     keep: Sequence[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns of ``schema``, computed from column ``text``.

    ``start()`` runs once in each task and returns the function that maps an
    Arrow array of texts to the list of new arrays. A column of the same name
    is replaced. ``keep`` limits the other columns that are carried along.
    """
    new = T.StructType.fromDDL(schema)
    kept = [c for c in others(df, new.names) if keep is None or c in keep]
    rows = df.select(*[quoted(c) for c in kept])
    out = T.StructType([*rows.schema.fields, *new.fields])
    if text not in kept or rows.schema[text].dataType != T.StringType():
        rows = df.select(*[quoted(c) for c in kept], quoted(text).cast("string").alias(_TEXT))
    at = rows.columns.index(_TEXT if _TEXT in rows.columns else text)

    def run(batches):
        compute = start()
        for batch in slices(batches, at, slice_bytes):
            arrays = compute(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *arrays], names=out.names)

    return rows.mapInArrow(run, out)


def record_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def held_out(key) -> F.Column:
    """True for the quarter of the rows, by checksum of ``key`` as text, that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
