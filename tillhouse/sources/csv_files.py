"""Read CSV files into DataFrames of raw header and record text.

``spark.read.csv`` is unsuitable for uploads from many senders: it applies one header to all files, cannot
distinguish empty from missing fields, and reads each file in a single task in multiline mode. This module
instead splits files into records, tagged with their file and position, and then splits records into fields.

Files and archived contents share one grammar: a quote opens a field only at the start of a line or after a
comma; elsewhere it is a literal, as in 5" nail. A file that cannot be parsed this way is rejected entirely.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_as_null
from tillhouse.sources.csv_quotes import FOLLOWED_LINES, follow_lines, split_fields
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import StoragePath, path_of, require_path_exists

UTF_8 = "UTF-8"

# File rejection reasons: invalid bytes for the encoding, an unterminated quoted field, or a name
# starting with "_" or ".", which Spark's readers skip.
BAD_ENCODING = "bad_encoding"
OPEN_QUOTE = "open_quote"
HIDDEN_NAME = "hidden_name"

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# Marker and metadata files that writers and file managers create alongside the data.
_MARKER_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|spark_metadata|(started|committed)_\d+)|\.(.*\.crc|DS_Store|gitkeep)"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'(?<![^,\n])"{_IN_QUOTES}"'
_FIELD = rf"(?:{_QUOTED})?+[^,]*+"
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|"|\r(?!\n|\z))++'
_ENDS_IN_QUOTES = rf'\A(?:[^"]++|{_QUOTED}|(?<=[^,\n])")*+"'
_BLANK = r"[\ufeff\p{IsWhite_Space}&&[^\n]]*+"
_BEFORE_HEADER = rf"\A\ufeff?+(?:{_BLANK}(?:\n|\z))*+"

_SPLIT_KEY = ("file_name", "split")


@dataclass(frozen=True)
class CsvFiles:
    """The raw headers and records of a set of CSV files.

    ``headers`` has (file_name, text, fault) for every file; ``text`` is null for blank or rejected files.
    ``records`` has (file_name, line_no, text) for every data record of an accepted file, excluding
    empty lines. ``line_no`` is the 1-based record number within the file.
    """

    headers: DataFrame
    records: DataFrame


def read_csv_files(spark: SparkSession, path: str, encoding: str = UTF_8) -> CsvFiles:
    """Read the CSV files at ``path``: a single file, a directory, or a ``.parquet`` archive of file contents.

    ``encoding`` must use ASCII-compatible line breaks, as UTF-8 and ISO-8859-1 do.
    """
    require_path_exists(spark, path)
    if is_parquet(path):
        return from_archive(spark.read.parquet(path))
    text_df = spark.read.text(path, **TEXT_OPTIONS)
    files = assemble_csv_files(label_file_lines(text_df, encoding), path)
    # Empty files produce no rows, so take the file names from the input listing.
    file_names_df = _create_file_names_df(
        spark, path, [path_of(file_uri) for file_uri in text_df.inputFiles()]
    )
    return with_hidden_files(
        CsvFiles(file_names_df.join(files.headers, "file_name", "left"), files.records),
        path,
    )


def with_hidden_files(files: CsvFiles, path: str) -> CsvFiles:
    """Add the hidden files and directories that Spark skips at ``path``, marking them as rejected."""
    spark = files.headers.sparkSession
    root = StoragePath(spark, path)
    entries = [str(root)]
    if root.is_folder():
        dir_globs = takewhile(
            lambda dir_glob: any(root.matches(f"{dir_glob}*")),
            ("*/" * depth for depth in count()),
        )
        entries = [
            str(entry)
            for dir_glob in dir_globs
            for entry in root.matches(f"{dir_glob}[_.]*")
        ]
    prefix = _get_path_prefix(spark, path)

    def is_skipped_input(entry: str) -> bool:
        *parent_dirs, name = entry.removeprefix(prefix).split("/")
        return (
            _is_hidden(name)
            and not _MARKER_FILE_PATTERN.fullmatch(name)
            and not any(map(_is_hidden, parent_dirs))
        )

    skipped_paths = list(filter(is_skipped_input, entries))
    if not skipped_paths:
        return files
    hidden_df = _create_file_names_df(spark, path, skipped_paths).withColumn(
        "fault", F.lit(HIDDEN_NAME)
    )
    return CsvFiles(
        files.headers.unionByName(hidden_df, allowMissingColumns=True), files.records
    )


def is_parquet(path: str) -> bool:
    """Return whether the path names a Parquet table rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def split_record(record: Column) -> Column:
    """Split a record with any number of fields into an array, preserving quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def parse_fields(
    records: DataFrame,
    max_fields: Column | int,
    indices: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``field_count`` and a ``fields`` array of the values at ``indices`` (default: the first ``max_fields``).

    Empty and missing fields are null, as are all fields of a record with more than ``max_fields``. The cost
    of parsing a record depends only on its own length, not on the width of other records.
    """
    split_df = records.withColumn(
        "split", F.arrow_udf(split_fields, "array<string>")("text")
    )
    field_count, indices = F.size("split"), (
        range(max_fields) if indices is None else indices
    )
    selected_fields = F.array(
        *(F.when(field_count <= max_fields, F.get("split", index)) for index in indices)
    )
    return split_df.withColumns(
        {"field_count": field_count, "fields": selected_fields}
    ).drop("split")


def from_archive(archive: DataFrame) -> CsvFiles:
    """Split a table of (file_name, content) into headers and records.

    Records are rebalanced so that uneven file sizes do not skew field parsing.
    """
    content = F.regexp_replace("content", _BEFORE_HEADER, "")
    reject_reason = F.when(~F.is_valid_utf8("content"), BAD_ENCODING).when(
        content.rlike(_ENDS_IN_QUOTES), OPEN_QUOTE
    )
    files = archive.withColumn("fault", reject_reason).withColumn(
        "content", F.when(F.isnull("fault"), content)
    )
    header = empty_as_null(F.regexp_extract("content", _RECORD, 0)).alias("text")
    records = F.posexplode_outer(
        F.regexp_extract_all("content", F.lit(_RECORD), 0)
    ).alias("line_no", "text")
    return CsvFiles(
        files.select("file_name", header, "fault"),
        files.select("file_name", records)
        .filter("line_no > 0")
        .hint("rebalance", "file_name", "line_no"),
    )


def label_file_lines(text_df: DataFrame, encoding: str = UTF_8) -> DataFrame:
    """Label each line of a batch or streaming text source with its file URI and split offset.

    Lines that are invalid in the given encoding are null.
    """
    value = F.col("value")
    line = (
        F.try_validate_utf8(value)
        if encoding.upper() == UTF_8
        else F.decode(value.cast("binary"), encoding)
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
    )


def assemble_csv_files(lines: DataFrame, path: str) -> CsvFiles:
    """Assemble the ``label_file_lines`` output for ``path`` into headers and records, keeping files splittable.

    A task cannot know whether its split starts inside a quoted field, so it tracks the quote state for both
    cases. One summary row per split is then enough to resolve the actual states from the start of the file.
    ``lines`` must come directly from the file scan; only the lines of multiline records are shuffled.
    """
    track_quotes = partial(
        follow_lines, prefix=_get_path_prefix(lines.sparkSession, path)
    )
    line_states = materialize(
        lines.mapInArrow(track_quotes, FOLLOWED_LINES), "csv-lines"
    )
    splits = materialize(_resolve_split_states(line_states), "csv-splits")
    numbered_lines = line_states.join(
        splits.filter(F.isnull("fault")), list(_SPLIT_KEY)
    ).selectExpr(
        *_SPLIT_KEY,
        "position",
        "line AS text",
        "if(begins_inside = 1, records_1, records_0) + shift AS line_no",
        "if(begins_inside = 1, continued_1, continued_0) AS continued",
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "position", "text")))
    multiline_records = (
        numbered_lines.filter("continued")
        .groupBy("file_name", "line_no")
        .agg(F.array_join(sorted_lines["text"], "\n"))
    )
    records = (
        numbered_lines.filter("NOT continued")
        .select("file_name", "line_no", "text")
        .union(multiline_records)
    )
    text = F.col("text")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    records = records.filter(~text.isin("", "\r")).withColumn("text", text_without_cr)
    headers = (
        splits.select("file_name", "fault")
        .distinct()
        .join(records.filter("line_no = 0"), "file_name", "left")
    )
    return CsvFiles(
        headers.select("file_name", "text", "fault"), records.filter("line_no > 0")
    )


def _resolve_split_states(line_states: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``begins_inside``), record offset (``shift``) and file ``fault``."""
    summaries = line_states.groupBy(*_SPLIT_KEY).agg(
        *(
            F.max_by(f"ends_{start_state}", "position").alias(f"own_{start_state}")
            for start_state in (0, 1)
        ),
        *(
            F.max(f"records_{start_state}").alias(f"records_{start_state}")
            for start_state in (0, 1)
        ),
        F.min(F.when(~F.col("line").rlike(rf"\A{_BLANK}\z"), F.col("records_0"))).alias(
            "first_filled"
        ),
        F.some(F.isnull("line")).alias("garbled"),
    )
    running_window = Window.partitionBy("file_name").orderBy("split")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_states = _propagate_quote_state(summaries, running_window)
    record_count = F.expr("if(begins_inside = 1, records_1, records_0)")
    split_offsets = split_states.withColumn(
        "earlier", F.sum(record_count).over(running_window) - record_count
    )
    header_position = F.first(
        F.col("earlier") + F.col("first_filled"), ignorenulls=True
    ).over(file_window)
    # A blank file has no header, so treat all of its lines as preceding one.
    offset = F.col("earlier") - F.coalesce(
        header_position, F.sum(record_count).over(file_window) + 1
    )
    reject_reason = F.when(F.max("garbled").over(file_window), BAD_ENCODING)
    reject_reason = reject_reason.when(
        F.last("ends_inside").over(file_window) == 1, OPEN_QUOTE
    )
    return split_offsets.select(
        *_SPLIT_KEY,
        "begins_inside",
        offset.alias("shift"),
        reject_reason.alias("fault"),
    )


def _propagate_quote_state(splits: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Add ``begins_inside`` and ``ends_inside``, given each split's end state per start state (``own_0``, ``own_1``).

    A split either resets the quote state (both end states agree), preserves it, or flips it. The actual state
    is therefore that of the last reset, or unquoted if there is none, with all later flips applied.
    """
    flip_counts = splits.withColumn(
        "flips", F.count_if(F.col("own_0") > F.col("own_1")).over(running_window)
    )
    last_reset = F.last(
        F.expr("if(own_0 = own_1, own_0 + flips, NULL)"), ignorenulls=True
    ).over(running_window)
    end_states = flip_counts.withColumn(
        "ends_inside", (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2
    )
    return end_states.withColumn(
        "begins_inside", F.lag("ends_inside", default=0).over(running_window)
    )


def _get_path_prefix(spark: SparkSession, path: str) -> str:
    storage_path = StoragePath(spark, path)
    return (
        f"{storage_path}/"
        if storage_path.is_folder()
        else str(storage_path).rpartition("/")[0] + "/"
    )


def _create_file_names_df(
    spark: SparkSession, path: str, file_paths: list[str]
) -> DataFrame:
    prefix = _get_path_prefix(spark, path)
    names = pa.array(
        [file_path.removeprefix(prefix) for file_path in file_paths], pa.string()
    )
    return spark.createDataFrame(pa.table({"file_name": names}))


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name
