"""Detect record boundaries in CSV files with multiline quoted fields, processing file splits in parallel.

A quote opens a field only at the start of that field, so parsing a line depends on whether it begins inside quotes.
Each line is therefore matched under both assumptions to get its state transition: the end state for each start
state. A prefix scan composes the transitions within each file split and then across splits. Only the lines of
multiline records are ever grouped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    max_by,
    sort_array,
    struct,
)

from courtcast.sources.scratch import pin

_QUOTED_TEXT = '(?:[^"]++|"")*+'
# A field is quoted, unquoted or empty. Quotes inside an unquoted field are literal characters.
FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n][^,\r\n]*+|)'
# Chunk size for scanning numbered lines. Each chunk is treated as a file split.
STRETCH_LINES = 100_000

# Parser states at a line boundary, and the status of a record that ends in each state.
_CLOSED, _OPEN, _BROKEN = 0, 1, 2
_STATUSES = ("closed", "unclosed", "broken")
_SPLIT = ["file", "split"]
_SPLIT_WINDOW = "PARTITION BY file, split ORDER BY serial"
_FILE_WINDOW = "PARTITION BY file ORDER BY split"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as `value`, with its `file`, `split` offset and a `serial` that increases within the split."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value",
    )


def leaves_quote_open(line: str) -> str:
    """Return a SQL predicate that is true if `line`, parsed as the start of a record, ends inside a quoted field."""
    return rf"""(contains({line}, '"') AND {line} RLIKE r'\A(?:{FIELD},)*+"{_QUOTED_TEXT}\z')"""


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge each multiline record in the output of `read_lines` into its first line.

    Raises before merging if a quote is never closed or a field continues after its closing quote.
    """
    lines = pin(lines)
    irregular_lines = pin(_find_irregular_lines(lines))
    _check_quotes_closed(irregular_lines, lines)
    parts = sort_array(collect_list(struct("split", "serial", "value"))).alias("parts")
    records = (
        lines.join(irregular_lines.select("serial", "opener"), "serial")
        .groupBy("file", "opener")
        .agg(parts)
    )
    merged = records.selectExpr(
        "file", "opener.*", r"array_join(parts.value, '\n') AS value"
    )
    return lines.join(
        irregular_lines.select("serial"), "serial", "left_anti"
    ).unionByName(merged)


def find_irregular_records(lines: DataFrame) -> DataFrame:
    """Find multiline records and records with malformed quotes in numbered lines, without aggregating their text.

    Each record spans `first_line_no` to `last_line_no` and has `line_count` distinct lines. Its `status` is 'closed'
    if it is valid, 'broken' if a field continues after its closing quote, and 'unclosed' if the file ends first. The
    line after a broken record starts a new one. Null lines count as empty, and a leading byte-order mark is ignored.
    """
    chunked_lines = (
        lines.select("file_id", "line_no", "line_text")
        .distinct()
        .selectExpr(
            "file_id AS file",
            f"line_no DIV {STRETCH_LINES} AS split",
            "line_no AS serial",
            r"regexp_replace(coalesce(line_text, ''), r'\A\x{FEFF}', '') AS value",
        )
    )
    records = _find_irregular_lines(pin(chunked_lines)).groupBy(
        col("file").alias("file_id"), "opener"
    )
    return records.agg(
        expr("min(serial) AS first_line_no"),
        expr("max(serial) AS last_line_no"),
        expr("count(*) AS line_count"),
        expr(f"array{_STATUSES}[max_by(after, serial)] AS status"),
    ).drop("opener")


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert lines or records to the delivered-line schema: `file_id` (path), zero-based `line_no`, `line_text`."""
    lines = pin(lines)
    offsets = (
        lines.groupBy(*_SPLIT)
        .count()
        .selectExpr(*_SPLIT, f"sum(count) OVER ({_FILE_WINDOW}) - count AS earlier")
    )
    return lines.join(offsets, _SPLIT).selectExpr(
        "file AS file_id",
        f"earlier + row_number() OVER ({_SPLIT_WINDOW}) - 1 AS line_no",
        "value AS line_text",
    )


def _find_irregular_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not valid single-line records, with their quote states and record start (`opener`)."""
    return _with_record_starts(
        _with_quote_states(lines).filter(f"before = {_OPEN} OR after <> {_CLOSED}")
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Return each line's position and the quote states `before` and `after` it."""

    def end_state_expr(line: str) -> str:
        is_valid = rf"{line} RLIKE r'\A(?:{FIELD},)*+{FIELD}\r?\z'"
        return f"CASE WHEN {leaves_quote_open(line)} THEN {_OPEN} WHEN {is_valid} THEN {_CLOSED} ELSE {_BROKEN} END"

    end_states = ", ".join(map(end_state_expr, ("value", """concat('"', value)""")))
    transition_expr = f"""if(contains(value, '"'), array({end_states}), array({_CLOSED}, {_OPEN})) AS transition"""
    transitions = lines.selectExpr(*_SPLIT, "serial", transition_expr).selectExpr(
        "*",
        f"int(transition[0] = {_OPEN}) AS flip",
        f"(transition[0] = {_OPEN}) = (transition[1] = {_OPEN}) AS resets",
    )
    cumulative = _compose_transitions(transitions, _SPLIT_WINDOW)
    splits = cumulative.groupBy(*_SPLIT).agg(
        *[max_by(name, "serial").alias(name) for name in ("flip", "resets")]
    )
    entry_states = _compose_transitions(splits, _FILE_WINDOW).selectExpr(
        *_SPLIT, f"lag(flip, 1, {_CLOSED}) OVER ({_FILE_WINDOW}) AS entry"
    )
    before_expr = f"coalesce(lag(if(resets, flip, flip ^ entry)) OVER ({_SPLIT_WINDOW}), entry) AS before"
    line_states = cumulative.join(entry_states, _SPLIT).selectExpr("*", before_expr)
    return line_states.selectExpr(
        *_SPLIT, "serial", "before", "transition[before] AS after"
    )


def _compose_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Compose transitions cumulatively over `window`. Each optionally `resets` the state and then may `flip` it."""
    with_flips = transitions.selectExpr("*", f"sum(flip) OVER ({window}) AS flips")
    with_baseline = with_flips.selectExpr(
        "*", f"max(if(resets, flips - flip, NULL)) OVER ({window}) AS forgotten"
    )
    composed = {
        "flip": expr("int((flips - coalesce(forgotten, 0)) % 2)"),
        "resets": isnotnull("forgotten"),
    }
    return with_baseline.withColumns(composed).select(transitions.columns)


def _with_record_starts(line_states: DataFrame) -> DataFrame:
    """Add `opener`, the split and serial of the first line of the enclosing record."""
    with_starts = line_states.selectExpr(
        "*", f"if(before = {_CLOSED}, struct(split, serial), NULL) AS own"
    )
    last_starts = with_starts.groupBy(*_SPLIT).agg(F.max("own").alias("own"))
    last_starts = last_starts.selectExpr(
        *_SPLIT, f"lag(own) IGNORE NULLS OVER ({_FILE_WINDOW}) AS carried"
    )
    record_start_expr = f"coalesce(max(own) OVER ({_SPLIT_WINDOW}), carried) AS opener"
    return with_starts.join(last_starts, _SPLIT).selectExpr(
        *line_states.columns, record_start_expr
    )


def _check_quotes_closed(irregular_lines: DataFrame, lines: DataFrame) -> None:
    records = irregular_lines.groupBy("file", "opener").agg(F.min("after").alias("end"))
    if (
        malformed := records.filter(f"end <> {_CLOSED}")
        .orderBy("file", "opener")
        .first()
    ):
        (snippet,) = (
            lines.filter(f"serial = {malformed.opener.serial}")
            .selectExpr("left(value, 200)")
            .first()
        )
        raise ValueError(
            f"{malformed.file} has a quoted field that is not closed at its end, in the record: {snippet}"
        )
