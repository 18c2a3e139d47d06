"""Line corpora: uploaded text files as one document per non-blank line.

``text_lines`` holds delivered lines of uploaded files; a re-delivered line
repeats its ``line_key`` with an identical row. The line corpus keeps one row
per key, drops null and blank text, and numbers documents 1..N in file and
line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.text import is_blank
from wordloom.session import fresh_path, materialize, write_table

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_key", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

DOCUMENT_ORDER = ("file_path", "line_no", "line_key")

# Bits of monotonically_increasing_id that hold the row number inside a partition.
_ROW_BITS = 33


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered lines with the explicit ``text_lines`` schema."""
    return spark.read.schema(TEXT_LINES_SCHEMA).parquet(path)


def kept_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_key`` whose text has a non-white-space character,
    partitioned by ranges of ``DOCUMENT_ORDER``.

    Copies of a line are equal in all columns, so the texts are shuffled once,
    into that order, and copies are dropped where they meet.
    """
    ranges = lines.where(~is_blank(F.col("text"))).repartitionByRange(*DOCUMENT_ORDER)
    return ranges.dropDuplicates(list(DOCUMENT_ORDER))


def number_rows(
    df: DataFrame, order_by: list | tuple, id_col: str, name: str, start: int = 1, arranged: bool = False
) -> DataFrame:
    """Number rows ``start``.. without gaps in ``order_by`` order (names or
    sort expressions), without a single-partition window.

    A range-partitioned sort tags each row with ``monotonically_increasing_id``
    (partition index in the high bits, position in the low bits). The sorted
    table is written once, so the ids stay fixed if an executor is lost; then
    per-partition counts (one row per partition) give each partition its
    offset, which a broadcast join adds to the position. ``arranged`` says that
    the rows are already partitioned by ranges of this order.
    """
    order_cols = list(order_by)
    ordered = df.sortWithinPartitions(*order_cols) if arranged else df.orderBy(*order_cols)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged, f"{name}-sorted")
    part = F.shiftright("_mid", _ROW_BITS)
    offsets = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    mask = (1 << _ROW_BITS) - 1
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(mask)) + start).cast("long"))
        .drop("_mid", "_part", "_offset")
    )


def line_corpus(lines: DataFrame, name: str = "line-corpus") -> DataFrame:
    """The numbered line corpus: ``doc_id`` plus the stored columns.

    Lines are kept verbatim (no trimming, case change or normalization); equal
    text on several lines gives several documents. ``doc_id`` follows
    file_path (code-point order), then line_no, then line_key.
    """
    numbered = number_rows(kept_lines(lines), DOCUMENT_ORDER, "doc_id", name, arranged=True)
    return numbered.select("doc_id", "line_key", "file_path", "line_no", "text", "uploaded_at")


def write_line_corpus(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Build the line corpus and write it as a table keyed by ``doc_id``.

    Each file is sorted by ``doc_id``, so document lookups skip most row
    groups. Returns the table read back.
    """
    corpus = line_corpus(lines)
    target = path or fresh_path(lines.sparkSession, "line-corpus")
    return write_table(corpus.sortWithinPartitions("doc_id"), target)


def documents(corpus: DataFrame) -> DataFrame:
    """The (doc_id, text) view of a line corpus that the analyses read."""
    return corpus.select("doc_id", "text")


def index_documents(lines: DataFrame) -> DataFrame:
    """Number the kept lines 1..N: ``doc_id, text``."""
    return documents(line_corpus(lines, name="index-documents"))


def line_ingest_rejects(lines: DataFrame) -> DataFrame:
    """The delivered rows the line corpus leaves out, with the reason.

    Per ``line_key`` the first row counts as delivered; further identical rows
    are ``repeat_delivery`` (copies = extra copies). A delivered row with null
    text is ``null_text``; one with empty or white-space text is
    ``blank_text`` (copies = 1). One aggregate per key, map-side combined.
    """
    per_key = lines.groupBy("line_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("text").alias("text"),
    )
    repeats = per_key.where(F.col("rows") > 1).select(
        "line_key", F.lit("repeat_delivery").alias("reason"), (F.col("rows") - 1).alias("copies")
    )
    text_reason = F.when(F.col("text").isNull(), F.lit("null_text")).when(
        is_blank(F.col("text")), F.lit("blank_text")
    )
    bad_text = per_key.select("line_key", text_reason.alias("reason"), F.lit(1).cast("long").alias("copies")).where(
        F.col("reason").isNotNull()
    )
    return repeats.unionByName(bad_text)


def write_line_rejects(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rejects table beside the corpus table and return it read back."""
    target = path or fresh_path(lines.sparkSession, "line-rejects")
    return write_table(line_ingest_rejects(lines), target)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of plain-text files into one row per non-blank line.

    Lines split at LF only, so a carriage return inside a line stays part of
    it; text is kept exactly as written and blank lines are dropped. The
    reader is splittable, so large files spread over many tasks.
    """
    schema = T.StructType([T.StructField("text", T.StringType())])
    raw = (
        spark.read.schema(schema)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(path)
    )
    return raw.where(~is_blank(F.col("text")))


def corpus_manifest(spark: SparkSession, path: str) -> DataFrame:
    """List the files under ``path``: ``file_path`` (relative to ``path``, with
    a leading '/'), ``size`` in bytes and ``lines`` (blank lines included).

    Sizes come from file metadata only; line counts from a splittable scan.
    """
    root = path.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", F.col("_metadata.file_path").alias("url"), F.col("length").alias("size"))
    )
    lines = (
        spark.read.schema("value string")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(root)
        .groupBy(F.col("_metadata.file_path").alias("url"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _quote(root.split(":", 1)[-1].lstrip("/")), "")
    return (
        files.join(lines, "url", "left")
        .select(
            rel.alias("file_path"),
            F.col("size").cast("long").alias("size"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        )
    )


def _quote(text: str) -> str:
    import re

    return re.escape(text)
