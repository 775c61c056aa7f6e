"""Helpers shared by the corpus operators: text columns, id splits, sorted-group streaming."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Maps every byte to lower case and every ASCII byte that is no letter or digit to a space.
#: Bytes from 0x80 on (parts of non-ASCII characters) belong to words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def body(text: str = "text") -> Column:
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for ids whose crc32 (of the id as text) falls in the held-out fold; null ids are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def arrow_batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Callable[[pa.Table], np.ndarray]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group is cut.

    ``keys`` returns, for a table, a boolean array that is true where a row starts a new
    group.  Yields (rows, starts).  Only the last group of a batch is carried over.
    """
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        starts = np.flatnonzero(keys(table))
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest, np.array([0])


def keep_rows(docs: DataFrame, keep: Callable[[list[bytes]], np.ndarray], text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text passes ``keep``, in one pass without a shuffle.

    All columns pass through as they are, whatever their names.
    """
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(np.asarray(keep([t or b"" for t in texts]), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)
