"""Fault-tolerant CSV parsing: every data line becomes a typed row or a rejected record with a reason."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendlens.functions.csv_fields import STANDARD_CSV, CsvFormat, cast_field
from spendlens.plans.lookups import join_lookup
from spendlens.plans.shapes import with_pushdown_barrier
from spendlens.schemas import STAGED_LINES, TableSpec
from spendlens.sources.scratch import materialize

LINE_KEY = list(STAGED_LINES.key)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    spec: TableSpec,
    csv_format: CsvFormat = STANDARD_CSV,
    numbered: bool = False,
) -> DataFrame:
    """Read CSV data lines as string columns. ``numbered`` adds ``line_no`` but requires materializing the lines."""
    lines = read_lines(spark, path) if numbered else _read_unnumbered(spark, path)
    return split_lines(lines, spec, csv_format).drop(
        "line_text", *([] if numbered else ["line_no"])
    )


def load_tolerant(
    spark: SparkSession,
    path: str | list[str],
    spec: TableSpec,
    csv_format: CsvFormat = STANDARD_CSV,
    numbered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV files into typed rows and rejects. ``numbered`` adds ``line_no`` but requires materializing lines."""
    validated = validate_lines(
        read_lines(spark, path) if numbered else _read_unnumbered(spark, path),
        spec,
        csv_format,
    )
    drop_columns = [] if numbered else ["line_no"]
    return accepted_rows(validated).drop(*drop_columns), rejected_lines(
        validated, spec
    ).drop(*drop_columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``STANDARD_CSV`` files to a new directory, preserving leading and trailing whitespace.

    Multiline records are unsupported, so a value with a line break fails at write time rather than at load time.
    """

    def require_single_line(name: str) -> Column:
        error = F.raise_error(
            f"a value of {name} holds a line break, which a CSV line cannot"
        )
        return F.when(F.col(name).rlike(r"[\r\n]"), error).otherwise(F.col(name))

    df.withColumns(
        {
            name: require_single_line(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    ).write.csv(
        path,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``file_name, line_no, line_text``. File names must be unique.

    A large file is read by multiple tasks. Each task numbers the lines in its own split, and those
    numbers are offset by the line counts of the preceding splits to give line numbers within the file.
    """
    split_key = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(path).select(
            source_file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(split_key)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *split_key, (cumulative_line_count - F.col("last_position")).alias("shift")
        )
    )
    return join_lookup(lines, offsets, split_key).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )


def source_file_name() -> Column:
    """Return the URI-decoded source file name of each row in a file scan."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def split_lines(
    lines: DataFrame, spec: TableSpec, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Split data lines into string columns and add a ``well_formed`` flag. Malformed lines have all-null fields."""
    fields = F.col("fields")
    data_lines = lines.filter(
        csv_format.is_data_line(F.col("line_no"), F.col("line_text"))
    )
    raw_fields = F.struct(
        *[F.get(fields, index).alias(name) for index, name in enumerate(spec.columns)]
    )
    # Project each field to a column before unquoting it. Repeating the array access in every branch
    # would make the generated method too large to JIT-compile, and several times slower.
    return (
        with_pushdown_barrier(
            data_lines,
            "fields",
            csv_format.split_fields(F.col("line_text"), len(spec.fields)),
        )
        .select(
            *STAGED_LINES.columns,
            fields.isNotNull().alias("well_formed"),
            F.inline(F.array(raw_fields)),
        )
        .withColumns(
            {name: csv_format.field_text(F.col(name)) for name in spec.columns}
        )
    )


def validate_lines(
    lines: DataFrame, spec: TableSpec, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Validate data lines and cast their fields. Invalid lines get a ``reject_reason`` and keep their raw text."""
    typed_columns = [
        cast_field(F.col(field.name), field).alias(field.name) for field in spec.fields
    ]
    rejected_text = F.when(F.isnotnull("reject_reason"), F.col("line_text"))
    validated = with_pushdown_barrier(
        split_lines(lines, spec, csv_format), "reject_reason", _reject_reason(spec)
    )
    return validated.select(
        *LINE_KEY, *typed_columns, rejected_text.alias("line_text"), "reject_reason"
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the valid, typed rows from ``validate_lines``, with their file names and line numbers."""
    return validated.filter(F.isnull("reject_reason")).drop(
        "line_text", "reject_reason"
    )


def rejected_lines(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rejected lines from ``validate_lines``, using the same schema for every table."""
    rejects = validated.filter(F.isnotnull("reject_reason"))
    return rejects.select(
        F.lit(spec.name).alias("table_name"), *STAGED_LINES.columns, "reject_reason"
    )


def _read_unnumbered(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines in a single pass, setting ``line_no`` only in each file's first split, which contains the headers."""

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split_id, last_line_no = None, 0
        for batch in filter(len, batches):
            split_ids = batch["file"].to_numpy()
            row_indices = np.arange(len(batch))
            is_split_start = np.r_[
                split_ids[0] != last_split_id, split_ids[1:] != split_ids[:-1]
            ]
            line_numbers = (
                row_indices
                + 1
                - np.maximum.accumulate(
                    np.where(is_split_start, row_indices, -last_line_no)
                )
            )
            last_split_id = split_ids[-1]
            last_line_no = line_numbers[-1]
            line_no = pa.array(line_numbers, mask=batch["split_start"].to_numpy() > 0)
            yield pa.record_batch(
                [batch["file_name"], line_no, batch["value"]], names=line_columns
            )

    line_columns = STAGED_LINES.columns
    lines = spark.read.text(path).select(
        source_file_name().alias("file_name"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "value",
    )
    return lines.mapInArrow(add_line_numbers, STAGED_LINES.schema)


def _reject_reason(spec: TableSpec) -> Column:
    """Return the first validation rule that a parsed line fails, or null if the line is valid."""
    missing_required = F.lit(False)
    bad_number = F.lit(False)
    too_long = F.lit(False)
    for field in spec.fields:
        text = F.col(field.name)
        if field.required:
            missing_required |= text.isNull()
        if not isinstance(field.data_type, StringType):
            bad_number |= text.isNotNull() & cast_field(text, field).isNull()
        elif field.width:
            too_long |= F.length(text) > field.width
    return (
        F.when(~F.col("well_formed"), "malformed")
        .when(missing_required, "missing_required")
        .when(bad_number, "bad_number")
        .when(too_long, "too_long")
    )
