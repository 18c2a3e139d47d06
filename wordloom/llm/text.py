"""Words, numbering and worker-side caches shared by the training-data operators."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordloom import session

# ASCII letters become lower case, digits and bytes of other characters stay,
# every other ASCII byte separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def ascii_words(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8 bytes; null has none."""
    return text.encode("utf-8").translate(_WORD_BYTES).split() if text else []


class Numbering(dict):
    """Numbers values by first sight; ``fresh`` lists those seen since it was last emptied."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list = []

    def __missing__(self, value) -> int:
        number = self[value] = len(self)
        self.fresh.append(value)
        return number


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Tokens and ranks of a tokenizer's rank file: a token in base64 and its rank on each line."""
    with open(rank_file, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def arrow_schema(columns: str):
    """The Arrow schema of a table described in SQL's column notation."""
    return to_arrow_schema(StructType.fromDDL(columns))


_kept: dict[str, Any] = {}


def kept(name: str, build: Callable[[], Any]) -> Any:
    """An object that later tasks of the same Python worker use again.

    A worker holds one at a time, so that the caches of different operators
    don't add up; asking for another name drops the last one.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = build()
    return _kept[name]


BATCH_ROWS = 1000  # texts that Spark hands to Python at once


def prepare(spark: SparkSession) -> None:
    """Make a session ready for tasks that read whole texts in Python.

    Spark's batches of 10,000 rows suit narrow tables; with texts they would
    take hundreds of megabytes on both sides.
    """
    session.ship_package(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def by_size(batches: Iterable[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of at most ``most`` bytes of text; a longer text has a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def hash_remainder(column: str, divisor: int):
    """crc32 of a column's text modulo ``divisor``; a null counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


FILE_BITS = 36  # rows of a file that can be numbered, as a power of two


def numbered(df: DataFrame, row_column: str) -> DataFrame:
    """``df`` with a unique ``row_column`` that stays the same when a lost task runs again.

    Identifiers may be null or repeated, so decisions about rows travel by
    this number. Rows that come straight from Parquet files are numbered by
    their place in them. Other tables are written once with their numbers.
    """
    spark, path = df.sparkSession, free_name(df, "path")
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(row_column))
    except AnalysisException:  # not rows of files
        return session.materialize(df.withColumn(row_column, F.monotonically_increasing_id()), "numbered")
    names = sorted(r[0] for r in placed.select(path).distinct().collect())
    files = [(name, number << FILE_BITS) for number, name in enumerate(names)]
    first = free_name(placed, "first")
    # One row for each file; Spark plans the scan from the same list.
    numbers = F.broadcast(spark.createDataFrame(files, f"`{path}` string, `{first}` long"))
    return placed.join(numbers, path).withColumn(row_column, F.col(first) + F.col(row_column)).select(*df.columns, row_column)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
