"""Read a directory of raw CSV files into a delivery, the input to validation and loading.

Files are read as splittable text, so even one large file is read in parallel. A record ends at an
unquoted line break. A quote opens a quoted value only at the start of a field, so a stray quote
corrupts only its own record. An unterminated quoted value extends to the end of the file.

Each line's ending quote state is first computed for both starting states, inside and outside
quotes. A line either sets the state (``settles``), preserves it or toggles it (``flips``). The
actual state is the most recently set value, inverted once for each toggle since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)

from nightledger.operators.joins import splittable_join
from nightledger.operators.ordered import (
    ordered_groups,
    position,
    previous_row,
    running_max,
    running_sum,
)
from nightledger.schema import TABLES
from nightledger.sources.files import Folder
from nightledger.sources.scratch import materialize
from nightledger.sources.tables import create_literal_df

_OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def _read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read lines as ``path, number, text``, a zero-based ``record`` and an ``is_whole`` flag."""
    file_path = regexp_replace("_metadata.file_path", r"\A[^/]*:(//[^/]*)?", "")
    top_level_name = split(file_path, "/")[Folder(spark, input_dir).depth + 1]
    ends_quoted_from_outside = col("value").rlike(_ENDS_IN_QUOTES)
    ends_quoted_from_inside = concat(lit('"'), "value").rlike(_ENDS_IN_QUOTES)
    lines = spark.read.text(
        input_dir,
        lineSep="\n",
        pathGlobFilter="{*.csv,part-*}",
        recursiveFileLookup=True,
    ).select(
        url_decode(replace(top_level_name, lit("+"), lit("%2B"))).alias("path"),
        col("_metadata.file_name").alias("part"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("text"),
        (ends_quoted_from_outside & ~ends_quoted_from_inside)
        .cast("int")
        .alias("flips"),
        when(
            ends_quoted_from_outside == ends_quoted_from_inside,
            ends_quoted_from_outside.cast("int"),
        ).alias("settles"),
    )
    # Pack the line number with the state (lowest bit) so the max picks the last line that set it.
    last_set_state = running_max(expr("2 * number + (settles + flipped) % 2"))
    ends_in_quotes = expr("(coalesce(settled, 0) + flipped) % 2")
    starts_in_quotes = expr(
        "(coalesce(before.settled, 0) + coalesce(before.flipped, 0)) % 2"
    )
    return materialize(
        ordered_groups(lines, "path", ["part", "file_block_start", "row_id"])
        .measure(number=position(), flipped=running_sum(col("flips")))
        .measure(settled=last_set_state)
        .measure(
            ended=running_sum(1 - ends_in_quotes),
            before=previous_row("settled", "flipped"),
        )
        .rows.select(
            "path",
            "number",
            "text",
            (col("ended") - 1 + ends_in_quotes).alias("record"),
            (ends_in_quotes + starts_in_quotes == 0).alias("is_whole"),
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return ``path, record, text`` without the terminator. Only multiline records are shuffled."""
    sorted_lines = sort_array(collect_list(struct("number", "text")))["text"]
    return (
        lines.filter("NOT is_whole")
        .groupBy("path", "record")
        .agg(concat_ws("\n", sorted_lines).alias("text"))
        .union(lines.filter("is_whole").select("path", "record", "text"))
        .withColumn("text", regexp_replace("text", r"\r\z", ""))
    )


def _derive_names_from_path() -> dict[str, Column]:
    table_name = regexp_extract("path", rf"\A({'|'.join(TABLES)})(?![a-z])", 1)
    return {"table_name": table_name, "file_name": col("path")}


def fill_manifest_defaults(manifest: DataFrame) -> DataFrame:
    """Return ``path, table_name, file_name, expected_rows`` with manifest defaults applied."""
    existing_columns = manifest.columns
    default_columns = {
        name: value
        for name, value in _derive_names_from_path().items()
        if name not in existing_columns
    }
    expected_rows = col("expected_rows").cast("bigint")
    return manifest.withColumns(default_columns).select(
        "path", "table_name", "file_name", expected_rows
    )


def read_delivery(
    spark: SparkSession, input_dir: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read the files in ``input_dir`` as ``import_lines``, numbered in file name order.

    Each input is a ``*.csv`` file or a directory of consecutive ``part-*`` files. Its first record
    is the header, and its name prefix identifies the table (``rooms`` for ``rooms_002.csv``).

    ``manifest`` has one row per expected file, with its ``path`` relative to ``input_dir`` and its
    ``expected_rows``. It may also override ``table_name`` and ``file_name``.
    """
    if manifest is None:
        manifest = create_literal_df(spark, [], "path string, expected_rows bigint")
    lines = _read_numbered_lines(spark, input_dir)
    header = regexp_replace("text", r"\A\x{feff}", "").alias("header_line")
    files = (
        lines.groupBy("path", lit(input_dir).alias("folder"))
        .agg(count("*").alias("length"))
        .join(
            _assemble_records(lines.filter("record = 0")).select("path", header), "path"
        )
        .join(fill_manifest_defaults(manifest), "path", "left")
        .withColumns(
            {
                name: coalesce(name, value)
                for name, value in _derive_names_from_path().items()
            }
        )
    )
    ordered_files = ordered_groups(files, "folder", ["file_name", "path"])
    files = ordered_files.measure(end=running_sum(col("length"))).rows
    return splittable_join(
        _assemble_records(lines.filter("record > 0")), files, ["path"]
    ).select(
        (col("end") - col("length") + col("record")).alias("line_id"),
        "table_name",
        "file_name",
        "header_line",
        col("expected_rows").alias("declared_rows"),
        col("text").alias("csv_line"),
    )
