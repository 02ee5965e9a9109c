"""Read external CSV files and validate each record before ingestion.

Spark's CSV reader fails the whole job on one bad header, silently accepts unclosed quotes and
cannot split a file with quoted line breaks. These files are therefore read as lines, in blocks
processed by separate tasks. For each line, and then each block, we compute whether it ends inside
a quoted field for both possible starting states. This identifies the record boundaries, and only
a single record ever has to fit in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tokentrail.functions.text import empty_to_null
from tokentrail.functions.times import batch_time
from tokentrail.operators.batches import stage_batch
from tokentrail.operators.cleaning import with_parsed
from tokentrail.operators.sequence import WindowMeasure, along
from tokentrail.schemas import RAW_FIELDS, RAW_HEADERS
from tokentrail.session import apply_required_settings, stage
from tokentrail.sources.tables import quarantine

# CSV record grammar. Every repetition is possessive, so matching takes linear time.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
COMPLETE_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
MULTILINE_END_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}"[^,]*+(?:,{FIELD_PATTERN})*+\z'
VALID_RECORD_PATTERN = (
    rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(RAW_FIELDS) - 1}}}\z"
)
HEADER_PATTERN = ",".join(
    rf'(?:\Q{header}\E|"\Q{header}\E")' for header in RAW_HEADERS.values()
)

LINES_PER_BLOCK = 100_000
FILE = ["file_name", "path"]
PLACE = ["block", "line_no"]
# The `fault` value for continuation lines of a record with an unclosed quote.
CONTINUED = "continued"


def write_inbox_files(files: DataFrame, folder: str) -> None:
    """Write each (`file_name`, `csv_text`) row as a text file, partitioned by `file_name`."""
    contents = files.select("file_name", "csv_text")
    contents.write.partitionBy("file_name").text(folder, lineSep="\r\n")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` recursively into one row per `line`, with the `FILE` and `PLACE` columns."""
    lines = apply_required_settings(spark).read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    partition_value = regexp_extract(
        "_metadata.file_path", r"/file_name=([^/]+)/[^/]+$", 1
    )
    return lines.select(
        coalesce(empty_to_null(partition_value), col("_metadata.file_name")).alias(
            "file_name"
        ),
        xxhash64("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )


def split_into_lines(files: DataFrame) -> DataFrame:
    """Split (`file_name`, `csv_text`) rows into lines, as if written and read by `read_lines`."""
    text = concat_ws("", regexp_replace("csv_text", r"\A﻿", ""), lit("\r"))
    lines = files.select(
        "file_name", posexplode(split(text, "\n")).alias("line_no", "line")
    )
    block = floor(col("line_no") / LINES_PER_BLOCK)
    return lines.withColumns({"path": lit(0), "block": block})


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively over `window`.

    `from_outside` and `from_inside` indicate whether a row ends inside quotes for each starting
    state. A transition resets the state to a fixed value, toggles it or preserves it, so the
    result is determined by the last reset and the number of toggles since.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    flipped = col("flipped")
    parity_df = transitions.withColumn(
        "flipped", count_if(outside & ~inside).over(window) % 2 == 1
    )
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(window)
    start_states = {"from_outside": False, "from_inside": True}
    end_states = {
        name: coalesce(last_reset, lit(start)) != flipped
        for name, start in start_states.items()
    }
    return parity_df.withColumns(end_states).drop("flipped")


def _blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's starting quote state and validate the header (first non-empty line)."""
    first_line = F.min(when(~col("line").isin("", "\r"), struct(*PLACE, "line")))
    end_states = (
        max_by(name, "line_no").alias(name) for name in ("from_outside", "from_inside")
    )
    file_window = Window.partitionBy(*FILE)
    ordered_window = file_window.orderBy("block")
    header = F.min("first").over(file_window)
    fault = when(header.isNull(), "empty").when(
        ~header["line"].rlike(rf"\A{HEADER_PATTERN}\r?\z"), "bad_header"
    )
    blocks = _accumulate_quote_state(
        lines.groupBy(*FILE, "block").agg(first_line.alias("first"), *end_states),
        ordered_window,
    )
    return blocks.select(
        *FILE,
        "block",
        lag("from_outside", default=False).over(ordered_window).alias("starts_inside"),
        when(header["block"] == col("block"), header["line_no"]).alias("header_no"),
        fault.alias("fault"),
    )


def _merge_multiline_records(fragments: DataFrame) -> DataFrame:
    """Merge multiline records. Unclosed ones stay as separate lines, as their size is unbounded."""
    staged = stage_batch(fragments)
    closes_record = (~col("ends_inside")).cast("int")
    remaining_record_ends = WindowMeasure(closes_record, F.sum, start=0, backward=True)
    is_unclosed = col("from_end") == 0
    sorted_lines = sort_array(collect_list(struct(*PLACE, "line")))["line"]
    return (
        along(staged.rows, FILE, PLACE, staged.size, from_end=remaining_record_ends)
        .withColumn("from_end", col("from_end") + closes_record)
        .withColumn(
            "fault", coalesce("fault", when(is_unclosed & col("continues"), CONTINUED))
        )
        .groupBy(*FILE, "fault", "from_end", when(is_unclosed, struct(*PLACE)))
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Return one (`file_name`, `record`, `fault`) row per record after the header.

    `fault` is null for valid records and "malformed" for invalid ones. All records in a file with
    an unexpected header get "bad_header". A file with no records yields one row, marked "empty"
    or "no_rows".
    """
    block_window = Window.partitionBy(*FILE, "block").orderBy("line_no")
    line, fault = col("line"), col("fault")
    end_patterns = {
        "from_outside": COMPLETE_RECORD_PATTERN,
        "from_inside": MULTILINE_END_PATTERN,
    }
    lines = lines.withColumns(
        {name: ~line.rlike(pattern) for name, pattern in end_patterns.items()}
    )
    states = array("from_outside", "from_inside")
    previous_states = coalesce(lag(states).over(block_window), lit([False, True]))
    lines = stage(
        _accumulate_quote_state(lines, block_window).withColumn(
            "before", previous_states
        )
    )

    blocks = stage(_blocks(lines))
    start_state = col("starts_inside").cast("int")
    body = (
        lines.join(blocks, [*FILE, "block"])
        .filter(fault.isNotNull() | ~col("line_no").eqNullSafe(col("header_no")))
        .withColumns(
            {
                "continues": col("before")[start_state],
                "ends_inside": states[start_state],
            }
        )
        .select(*FILE, *PLACE, "line", "fault", "continues", "ends_inside")
    )
    is_fragment = col("continues") | col("ends_inside")
    columns = ["file_name", regexp_replace(line, r"\r\z", "").alias("record"), "fault"]
    malformed = when(~col("record").rlike(VALID_RECORD_PATTERN), "malformed")
    records = stage(
        body.filter(~is_fragment & ~line.isin("", "\r"))
        .select(*columns)
        .union(_merge_multiline_records(body.filter(is_fragment)).select(*columns))
        .withColumn("fault", coalesce(fault, malformed))
    )
    files = blocks.select("file_name", "fault").fillna({"fault": "no_rows"}).distinct()
    empty_files = files.join(
        records.select("file_name").distinct(), "file_name", "left_anti"
    )
    return records.unionByName(empty_files, allowMissingColumns=True)


def with_raw_fields(records: DataFrame) -> DataFrame:
    """Add the seven raw fields to the output of `split_records`; all are null if `fault` is set."""

    def unquote(field: Column) -> Column:
        quoted_text = regexp_extract(field, rf'\A"({QUOTED_TEXT_PATTERN})"', 1)
        suffix = substr(field, length(quoted_text) + 3)
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    valid_record = when(col("fault").isNull(), concat(lit(","), "record"))
    values = transform(
        regexp_extract_all(valid_record, lit(rf"\G,({FIELD_PATTERN})"), 1), unquote
    )
    fields = {
        name: empty_to_null(col("_fields")[index])
        for index, name in enumerate(RAW_FIELDS)
    }
    return with_parsed(records, _fields=values).withColumns(fields).drop("_fields")


def scan_inbox(spark: SparkSession, folder: str, quarantine_path: str) -> DataFrame:
    """Return the valid records in `folder` and quarantine invalid records and files."""
    records = split_records(read_lines(spark, folder))
    quarantine(records.filter(col("fault") != "no_rows"), quarantine_path)
    return with_raw_fields(records.filter(col("fault").isNull())).select(
        "file_name", batch_time("file_name").alias("batch_at"), *RAW_FIELDS
    )
