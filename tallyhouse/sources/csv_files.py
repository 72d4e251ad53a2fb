"""Read CSV files from a file system, with line numbers that preserve the source order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.functions.csv_text import strip_byte_order_mark
from tallyhouse.operators.columns import strip_header_bom, select_named
from tallyhouse.operators.joins import measure
from tallyhouse.scratch import stage
from tallyhouse.sources.deliveries import (
    LAYOUT_COLUMNS,
    STATUS_OK,
    Delivery,
    parse_headers,
)
from tallyhouse.sources.feeds import FeedSchema

# A block is an input split: the byte range of a file that one task reads.
_BLOCK_KEY_COLUMNS = ["_file", "_block_start"]
_BYTE_ORDER_MARK_BYTES = 3
_TEXT_BYTES_PER_TASK = 2**24
_HIDDEN_PATH_PATTERN = r"(\A|/)[._]|\._COPYING_\z"


def scan_csv(
    spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a common header as strings, adding a 1-based ``line_no`` in file order.

    Files are read recursively and ordered by path. ``multi_line`` allows line breaks in quoted
    fields, but limits parallelism to one task per file.
    """
    df = spark.read.option("recursiveFileLookup", True).csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        encoding=encoding,
        multiLine=multi_line,
    )
    return strip_header_bom(number_in_file_order(df, "line_no"))


def number_in_file_order(
    scan_df: DataFrame, output_column: str, per_folder: bool = False
) -> DataFrame:
    """Add a 1-based row number to a file scan, ordering files by path.

    With ``per_folder``, numbering restarts in each folder. Offsets come from a running total of
    per-block row counts, which avoids sorting the rows.
    """
    staged_df = stage(_add_block_metadata(scan_df))
    blocks_df = staged_df.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first")
    )
    partition_keys = [F.regexp_replace("_file", "[^/]*$", "")] if per_folder else []
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(partition_keys).orderBy(_decode_file_uri(), "_block_start")
    )
    preceding_rows -= F.col("_rows")
    offsets_df = blocks_df.select(
        *_BLOCK_KEY_COLUMNS, (preceding_rows + 1 - F.col("_first")).alias("_shift")
    )
    joined_df = staged_df.join(measure(offsets_df).hinted(), _BLOCK_KEY_COLUMNS)
    numbered_df = joined_df.withColumn(output_column, F.col("_id") + F.col("_shift"))
    return select_named(numbered_df, [*scan_df.columns, output_column])


def read_folder(spark: SparkSession, folder: str, feed: FeedSchema) -> Delivery:
    """Recursively read the UTF-8 files in a folder, parsing each with its own header.

    ``file_name`` is the path relative to the folder and defines the arrival order. Large files are
    read in parallel blocks, and each block is joined with its file's header. Spark skips names that
    start with a dot or an underscore, so those files get the status ``hidden``.
    """
    root = Folder(spark, folder)
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    # Spark assumes an open cost of megabytes per file, so small files would create too many tasks.
    num_partitions = max(
        root.size() // _TEXT_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    lines_df = stage(
        _add_block_metadata(text_df.select("value", "_metadata.file_size")).coalesce(
            num_partitions
        )
    )
    blocks = _summarize_blocks(lines_df).withColumn(
        "file_name", root.relative(_decode_file_uri())
    )
    blocks = measure(parse_headers(blocks, feed))

    headers_df = blocks.df.filter(F.col("_block_start") == 0).select(
        "file_name", "header", "status"
    )
    listing_df = root.files().select(root.relative(F.col("path")).alias("file_name"))
    skipped_status = F.when(
        F.col("file_name").rlike(_HIDDEN_PATH_PATTERN), "hidden"
    ).otherwise("empty")
    files_df = listing_df.join(headers_df, "file_name", "left")
    files_df = files_df.withColumn("status", F.coalesce("status", skipped_status))

    line_no = F.col("_id") + F.col("_shift")
    line = _strip_line_ending(F.col("value"), had_lf=line_no <= F.col("_ended_lines"))
    accepted_df = lines_df.join(blocks.hinted(), _BLOCK_KEY_COLUMNS).filter(
        F.col("status") == STATUS_OK
    )
    accepted_df = accepted_df.select(
        "file_name", *LAYOUT_COLUMNS, line_no.alias("line_no"), line.alias("line")
    )
    return Delivery(feed, ("file_name",), files_df, accepted_df)


def _add_block_metadata(scan_df: DataFrame) -> DataFrame:
    """Add the block key and an ``_id`` that is consecutive within each block, ready for staging."""
    return scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.monotonically_increasing_id().alias("_id"),
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return each block's line number offset, plus its file's header and terminated line count."""
    is_first_block = F.col("_block_start") == 0
    blocks_df = lines_df.groupBy(*_BLOCK_KEY_COLUMNS, "file_size").agg(
        F.count("*").alias("_rows"),
        F.min("_id").alias("_first"),
        F.min_by(F.when(is_first_block, F.col("value")), "_id").alias("_header"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
    )
    file_window = Window.partitionBy("_file")
    preceding_rows = F.sum("_rows").over(file_window.orderBy("_block_start")) - F.col(
        "_rows"
    )
    # Spark strips the BOM and hides a missing final newline. Infer both from the byte counts.
    size_diff = F.col("file_size") - F.sum("_bytes").over(file_window)
    had_bom = size_diff.isin(_BYTE_ORDER_MARK_BYTES, _BYTE_ORDER_MARK_BYTES - 1)
    lacks_final_newline = size_diff.isin(-1, _BYTE_ORDER_MARK_BYTES - 1)
    num_terminated_lines = F.sum("_rows").over(file_window) - lacks_final_newline.cast(
        "int"
    )
    header = _strip_line_ending(
        F.max("_header").over(file_window), had_lf=num_terminated_lines > 0
    )
    return blocks_df.select(
        *_BLOCK_KEY_COLUMNS,
        F.when(had_bom, header)
        .otherwise(strip_byte_order_mark(header))
        .alias("header"),
        (preceding_rows + 1 - F.col("_first")).alias("_shift"),
        num_terminated_lines.alias("_ended_lines"),
    )


def _decode_file_uri() -> Column:
    """URL-decode the file URI, preserving plus signs, which are literal in a path."""
    return F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))


def _strip_line_ending(line: Column, had_lf: Column) -> Column:
    """Strip the CR of a CRLF line ending. A CR with no following LF is kept as data."""
    return F.when(
        had_lf & line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
