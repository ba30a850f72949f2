"""Inventory CSV files in a landing folder: listing, validation and loading.

A landing file is a row ``(file_path, modified_at, content)``: its path, its
modification time and its whole text. ``landing_files`` reads a real folder
into that shape; most functions work on the rows, one file per row, so files are
validated in parallel. ``landed_lines`` reads a folder line by line instead, where
several tasks share a large file; ``rejected_among`` and ``parse_lines`` apply the same rules to its lines.

A file's lines end with LF or CRLF, and a final line break ends the last
line. A valid line has exactly four comma-separated fields: three integers
(optional minus sign, digits) and an integer or nothing (a NULL quantity),
read by position as ``inv_date_sk, inv_item_sk, inv_warehouse_sk,
inv_quantity_on_hand``. No header is skipped, so a header line is invalid.
A file with any invalid line is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.schemas import INVENTORY_DDL

# An integer field: optional minus sign and digits. Values must also fit a 64-bit column.
INTEGER = r"-?[0-9]+"
VALID_LINE = rf"\A{INTEGER},{INTEGER},{INTEGER},({INTEGER})?\z"
INVENTORY_COLUMNS = [c.split()[0] for c in INVENTORY_DDL.split(", ")]


def landing_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The files of a landing folder as ``(file_path, modified_at, content)``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.col("path").alias("file_path"),
                        F.col("modificationTime").alias("modified_at"),
                        F.decode(F.col("content"), "UTF-8").alias("content"))


def read_inventory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Trusted inventory CSV files read straight into the fixed schema.

    Fields bind by position and the first malformed row fails the read
    (``FAILFAST``); ``load_inventory`` is the validating path that rejects
    bad files whole instead.
    """
    return (spark.read.schema(INVENTORY_DDL).option("sep", ",").option("header", "false")
                 .option("mode", "FAILFAST").csv(path))


def file_lines(content: str | Column = "content") -> Column:
    """The lines of a file's text: split at LF, one CR before an LF removed, and
    no empty last line after a final line break."""
    text = F.col(content) if isinstance(content, str) else content
    parts = F.split(F.regexp_replace(text, "\r\n", "\n"), "\n", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def _valid_line(line: Column) -> Column:
    fits = F.forall(F.split(line, ",", -1), lambda field: (field == "") | field.try_cast("bigint").isNotNull())
    return line.rlike(VALID_LINE) & fits


def with_line_checks(files: DataFrame) -> DataFrame:
    """Adds ``lines``, ``first_bad_line`` (1-based, NULL when all are valid)
    and ``reason`` to each file row, without exploding the lines."""
    lines = file_lines("content")
    checked = files.withColumn("lines", lines)
    valid = F.transform(F.col("lines"), _valid_line)
    position = F.array_position(valid, F.lit(False))
    bad_line = F.get(F.col("lines"), (position - 1).cast("int"))
    return (checked.withColumn("first_bad_line", F.when(position > 0, position))
                   .withColumn("reason", F.when(position > 0, _reason(bad_line))))


def _reason(bad_line: Column) -> Column:
    """Why a line is invalid."""
    return F.when(F.size(F.split(bad_line, ",", -1)) != 4, F.lit("field_count")).otherwise(F.lit("not_integer"))


def list_files(files: DataFrame) -> DataFrame:
    """Size in UTF-8 bytes, modification time and line count of each file."""
    return files.select("file_path", F.octet_length("content").cast("bigint").alias("size_bytes"),
                        "modified_at", F.size(file_lines("content")).cast("bigint").alias("line_count"))


def rejected_files(files: DataFrame) -> DataFrame:
    """Files with an invalid line: the first one and why."""
    return (with_line_checks(files).where(F.col("first_bad_line").isNotNull())
                                   .select("file_path", F.col("first_bad_line").cast("bigint"), "reason"))


def parse_inventory(files: DataFrame) -> DataFrame:
    """The rows of every valid file, by position, with the fixed schema."""
    good = with_line_checks(files).where(F.col("first_bad_line").isNull())
    return parse_lines(good.select(F.explode("lines").alias("line")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """The fields of valid lines (``line``), by position, with the fixed schema."""
    fields = lines.select(F.split("line", ",", -1).alias("f"))
    return fields.select(*[
        F.when(F.col("f")[i] == "", F.lit(None)).otherwise(F.col("f")[i]).cast("bigint").alias(name)
        for i, name in enumerate(INVENTORY_COLUMNS)])


def landed_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The lines of a landing folder's files, with the file, the part of it that a task read, and the order in the part.

    A CR before the line break is taken off. The reader splits files by ``spark.sql.files.maxPartitionBytes``.
    """
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder)
    return text.select("_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_block_start").alias("part"),
                       F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r\z", "").alias("line"),
                       F.octet_length("value").alias("line_size"))


def rejected_among(lines: DataFrame) -> DataFrame:
    """``rejected_files`` for files read as ``landed_lines``.

    A part tells how many lines it has and which is its first invalid one; the parts before it give that line's number.
    What the reader hides shows in the file's size: without a final line break the last line keeps its CR, and
    a byte order mark belongs to the first line. Both make the line invalid.
    """
    reason = _reason(F.col("line"))
    parts = lines.groupBy("file_path", "file_size", "part").agg(
        F.count("*").alias("lines"), F.min("at").alias("start"), F.sum(F.col("line_size") + 1).alias("bytes"),
        F.min(F.when(~_valid_line(F.col("line")), F.struct("at", reason.alias("reason")))).alias("bad"),
        F.min(F.struct("at", reason.alias("reason"))).alias("first"),
        F.max(F.struct("at", reason.alias("reason"), (F.octet_length("line") < F.col("line_size")).alias("cr"))).alias("last"))
    before = F.sum("lines").over(Window.partitionBy("file_path").orderBy("part")) - F.col("lines")
    number = lambda line: F.struct((before + line["at"] - F.col("start") + 1).alias("first_bad_line"), line["reason"].alias("reason"))
    numbered = parts.select("file_path", "file_size", "part", "bytes", F.col("last.cr").alias("cr"), number(F.col("first")).alias("first"),
                            number(F.col("last")).alias("last"), F.when(F.col("bad").isNotNull(), number(F.col("bad"))).alias("bad"))
    files = numbered.groupBy("file_path", "file_size").agg(
        F.sum("bytes").alias("bytes"), F.min("bad").alias("bad"), F.min_by("first", "part").alias("first"),
        F.max_by("last", "part").alias("last"), F.max_by("cr", "part").alias("cr"))
    marked = F.col("file_size") - F.col("bytes") >= 2  # three bytes more than the lines, less a missing line break
    unended = (F.col("bytes") - F.col("file_size")).isin(1, -2)
    found = F.array_min(F.array("bad", F.when(marked, F.col("first")), F.when(unended & F.col("cr"), F.col("last"))))
    return files.select("file_path", found.alias("found")).where("found IS NOT NULL").select("file_path", "found.*")
