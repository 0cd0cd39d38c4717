"""Read and write the CSV interchange format: UTF-8, a header per file, commas, CRLF and ISO dates.

Strings are quoted only when needed, with embedded quotes doubled. Null is written as an empty
field and an empty string as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when
from pyspark.sql.types import StructType

from nightledger.operators.frames import row_in_partition
from nightledger.sources.files import Folder

LINE_END = "\r\n"
# Multiline CSV files are not splittable, so each must be read in full by a single task.
ROWS_PER_FILE = 1_000_000


def _encode_csv_field(name: str, data_type: str) -> Column:
    text = col(name).cast("string")
    if data_type == "string":
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        text = when((text == "") | text.rlike(r'[",\r\n]'), quoted).otherwise(text)
    return coalesce(text, lit(""))


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV to a new directory, preserving row order across files sorted by name.

    Lines are built manually because Spark's CSV writer, when configured for CRLF, also rewrites
    line breaks inside values. The output files are therefore named ``part-*.txt``.
    """
    header = ",".join(df.columns)
    record = concat_ws(
        ",", *(_encode_csv_field(name, data_type) for name, data_type in df.dtypes)
    )
    is_file_start = row_in_partition() % rows_per_file == 0
    lines = df.select(concat_ws(LINE_END, when(is_file_start, header), record))
    lines.write.option("maxRecordsPerFile", rows_per_file).text(path, lineSep=LINE_END)
    if not Folder(df.sparkSession, path).has_content("part-*"):
        header_only = df.sparkSession.range(1, numPartitions=1).select(lit(header))
        header_only.write.mode("append").text(path, lineSep=LINE_END)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    line_end: str | None = LINE_END,
) -> DataFrame:
    """Read trusted CSV files, failing if a header or value does not match ``schema``.

    If ``line_end`` is None, line endings are detected per file and normalized to LF inside values.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep=line_end,
        escape='"',
        # Spark reads "" as null by default. Use a null marker that no file contains so that only
        # unquoted empty fields become null.
        nullValue=uuid.uuid4().hex,
    )
