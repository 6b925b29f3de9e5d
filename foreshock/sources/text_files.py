"""Plain text file I/O, with line numbering and extraction of the series and model from file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    url_decode,
)

from foreshock.functions.text import safe_dir_name
from foreshock.operators.joins import LookupTable
from foreshock.operators.ordering import running_sorted, total
from foreshock.sources.folders import Folder, resolve_latest_version
from foreshock.sources.tables import build_file_stream_reader

# Single-server datasets may omit the series from their paths.
DEFAULT_SERIES_ID = "default"

LINE_COLUMNS = (
    "value AS line",
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS split",
)
NAMES_FOLDER = "_series"

# On a local disk Hadoop writes a checksum file next to each file, which doubles the cost of writing many small files.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read each ``line`` of the files under ``path``, with its ``file`` and ``split``. LF is the only separator."""
    reader = spark.read.options(recursiveFileLookup=True, lineSep="\n")
    return reader.text(
        resolve_latest_version(spark, path), wholetext=whole_files
    ).selectExpr(*LINE_COLUMNS)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of the files under ``path``, with the same columns as :func:`read_lines`."""
    return (
        build_file_stream_reader(spark)
        .text(path, lineSep="\n")
        .selectExpr(*LINE_COLUMNS)
    )


def with_split_positions(lines_df: DataFrame) -> DataFrame:
    """Add ``place``, a consecutive ID within each split. Call this before filtering or shuffling the lines."""
    return lines_df.withColumn("place", monotonically_increasing_id())


def number_lines(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``line_no`` within each ``group_cols`` group, ordering files by name.

    ``lines_df`` must be a materialized result of :func:`with_split_positions`. Only one row per split is sorted, so
    files may be of any size.
    """
    split_keys = list(dict.fromkeys([*group_cols, "file", "split"]))
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("place").alias("first"), expr("max(place) - min(place) + 1 AS lines")
    )
    cumulative_df = running_sorted(
        splits_df, group_cols, ["file", "split"], before=total("lines").before()
    )
    offsets = LookupTable(
        cumulative_df.selectExpr(*split_keys, "before - first + 1 AS shift"),
        64 + octet_length("file"),
    )
    return (
        offsets.join_to(lines_df, split_keys, ["place"])
        .withColumn("line_no", col("place") + col("shift"))
        .drop("shift")
    )


def extract_series_from_path() -> Column:
    """Extract the series from the last ``series=<name>`` folder in ``file``, defaulting to ``DEFAULT_SERIES_ID``."""
    name = url_decode(
        replace(regexp_extract("file", "^.*/series=([^/]+)/", 1), lit("+"), lit("%2B"))
    )
    return coalesce(nullif(name, lit("")), lit(DEFAULT_SERIES_ID))


def with_path_metadata(files_df: DataFrame, path: str) -> DataFrame:
    """Add ``series_id`` and ``model``, parsed from the path of each ``file`` under ``path``.

    The model is the number after the last "model" in the file or parent folder name, as in ``model=2/`` or
    ``result_model2.txt``, and defaults to 1. Paths are parsed for every row, so pass one row per file, not per line.
    """
    model = regexp_extract(
        "file", r"(?i)^.*model[=_-]?(\d+)[^/]*(?:/[^/]*)?$", 1
    ).try_cast("int")
    parsed_df = files_df.withColumns(
        {"series": extract_series_from_path(), "model": coalesce(model, lit(1))}
    )
    folder = Folder(
        files_df.sparkSession, resolve_latest_version(files_df.sparkSession, path)
    )
    if not folder.holds(NAMES_FOLDER):
        return parsed_df.withColumnRenamed("series", "series_id")
    names_df = folder.spark.read.schema("series string, series_id string").json(
        f"{folder.path}/{NAMES_FOLDER}/names"
    )
    resolved_df = LookupTable(names_df, 128 + octet_length("series_id")).join_to(
        parsed_df, ["series"], ["file"]
    )
    return resolved_df.withColumn("series_id", coalesce("series_id", "series")).drop(
        "series"
    )


def write_by_series(
    df: DataFrame,
    path: str,
    text_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str] = (),
) -> None:
    """Write ``text_col`` as one file per ``series_id`` and ``partition_by`` value, with lines sorted by ``order_by``.

    Without ``order_by``, each row becomes its own file in the partition, which is much cheaper than a folder per row.
    Series IDs that are not safe folder names are hashed, and a hidden lookup table stores the original IDs.
    """
    series_df = df.withColumn("series", safe_dir_name(col("series_id")))
    partition_cols = ["series", *partition_by]
    partitioned_df = series_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )
    writer = (
        partitioned_df.sortWithinPartitions(*partition_cols, *order_by)
        .select(*partition_cols, text_col)
        .write.partitionBy(*partition_cols)
    )
    writer.options(maxRecordsPerFile=0 if order_by else 1, **NO_CHECKSUM_OPTIONS).text(
        path
    )
    hashed_names_df = (
        series_df.filter("series != series_id").select("series", "series_id").distinct()
    )
    hashed_names_df.write.json(f"{path}/{NAMES_FOLDER}/names")
