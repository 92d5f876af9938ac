"""Read CSV files of any size by input split, with support for multiline quoted fields.

Each *record* row contains the file ``uri``, the byte offset of its ``split``, a sequence number ``place``
that is consecutive within the split, and the ``record`` text. Blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.functions.csv_text import (
    BYTE_ORDER_MARK,
    split_csv_records,
    is_not_blank,
    leaves_quote_open,
)

SPLIT_KEY = ["uri", "split"]


def scan_lines(
    spark: SparkSession, paths: Sequence[str], file_filter: Column | None = None
) -> DataFrame:
    """Read each ``line`` of the ``.csv`` files under ``paths``. ``file_filter`` is a predicate on ``_metadata``."""
    lines = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.csv", lineSep="\n"
    ).text(list(paths))
    return (lines if file_filter is None else lines.filter(file_filter)).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def parse_single_line_records(lines: DataFrame) -> DataFrame:
    """Parse each line as a record. Files with an ``irregular`` line need :func:`parse_multiline_records` instead."""
    trimmed = F.ltrim(F.rtrim("line", F.lit("\r")), F.lit(BYTE_ORDER_MARK))
    records = lines.select(*SPLIT_KEY, trimmed.alias("record")).filter(
        is_not_blank("record")
    )
    is_irregular = leaves_quote_open("record") | F.col("record").contains("\r")
    return records.withColumns(
        {"place": F.monotonically_increasing_id(), "irregular": is_irregular}
    )


def parse_multiline_records(lines: DataFrame) -> DataFrame:
    """Parse lines into records, reassembling multiline quoted fields across split boundaries.

    If a quote is never closed, its line and all subsequent lines become separate records.
    """
    line_columns = {
        "place": F.monotonically_increasing_id(),
        "opens": leaves_quote_open("line"),
        "stays_open": leaves_quote_open(F.concat(F.lit('"'), "line")),
    }
    # Materialize the lines because two scans of the same files may produce different splits.
    line_window = Window.partitionBy(*SPLIT_KEY).orderBy("place")
    transitions = materialize(
        _propagate_quote_state(lines.withColumns(line_columns), line_window)
    )

    split_window = Window.partitionBy("uri").orderBy("split")
    end_states = transitions.groupBy(*SPLIT_KEY).agg(
        *[F.max_by(c, "place").alias(c) for c in ("opens", "stays_open")]
    )
    starts_in_quote = (
        F.lag("opens", default=False).over(split_window).alias("entered_open")
    )
    start_states = _propagate_quote_state(end_states, split_window).select(
        *SPLIT_KEY, starts_in_quote
    )
    states = transitions.join(start_states, SPLIT_KEY).withColumn(
        "is_open", F.expr("IF(entered_open, stays_open, opens)")
    )

    # Group lines by their record's last line: the first line at or after each one that ends outside quotes.
    record_end = F.expr("IF(is_open, NULL, struct(split, place))")
    later_splits = (
        Window.partitionBy("uri")
        .orderBy(F.desc("split"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_ends = states.groupBy(*SPLIT_KEY).agg(F.min(record_end).alias("closing"))
    next_ends = first_ends.select(
        *SPLIT_KEY, F.min("closing").over(later_splits).alias("later_closing")
    )
    lookahead_window = Window.partitionBy(*SPLIT_KEY).orderBy(F.desc("place"))
    last_line = F.coalesce(
        F.min(record_end).over(lookahead_window),
        "later_closing",
        F.struct("split", "place"),
    )
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n') AS text"
    )
    merged = (
        states.join(next_ends, SPLIT_KEY)
        .withColumn("last_line", last_line)
        .groupBy("uri", "last_line")
        .agg(text)
    )

    records = merged.select(
        "uri",
        "last_line.*",
        F.posexplode(split_csv_records("text")).alias("piece", "record"),
    )
    position = F.row_number().over(
        Window.partitionBy(*SPLIT_KEY).orderBy("place", "piece")
    )
    return materialize(
        records.select(*SPLIT_KEY, "record", position.cast("bigint").alias("place"))
    )


def summarize_splits(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per split with ``n_records``, any ``aggregates``, and the row number offset ``shift``.

    ``place + shift`` is a record's row number in its file: 0 for the header, with data rows starting at 1.
    """
    base_aggs = [F.expr("count(*) AS n_records"), F.expr("max(place) AS last_place")]
    running_count = F.sum("n_records").over(Window.partitionBy("uri").orderBy("split"))
    return (
        records.groupBy(*SPLIT_KEY)
        .agg(*base_aggs, *aggregates)
        .withColumn("shift", running_count - F.expr("last_place + 1"))
    )


def summarize_splits_with_headers(records: DataFrame) -> DataFrame:
    """Return the output of :func:`summarize_splits` with each file's ``header`` record added."""
    splits = summarize_splits(records, F.expr("min_by(record, place) AS header"))
    return materialize(
        splits.withColumn(
            "header", F.first("header").over(Window.partitionBy("uri").orderBy("split"))
        )
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each text segment's quote state transition with the cumulative transition through that segment.

    A transition records whether the segment ends inside quotes when it starts outside them (``opens``) and
    when it starts inside them (``stays_open``). A segment therefore preserves, toggles or sets the state.
    The cumulative state is the last value set, flipped once for each subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_parity = df.withColumn(
        "swapped",
        F.count_if(F.expr("opens AND NOT stays_open")).over(running_window) % 2 == 1,
    )
    anchor_state = F.expr("IF(opens = stays_open, opens != swapped, NULL)")
    with_anchor = with_parity.withColumn(
        "anchor", F.last(anchor_state, ignorenulls=True).over(running_window)
    )
    state_exprs = {
        "opens": "coalesce(anchor, false) != swapped",
        "stays_open": "coalesce(anchor, true) != swapped",
    }
    return with_anchor.withColumns(
        {name: F.expr(expr) for name, expr in state_exprs.items()}
    ).drop("swapped", "anchor")
