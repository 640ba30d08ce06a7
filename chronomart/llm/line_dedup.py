"""Deduplicate repeated runs of lines across the corpus using winnowing. Implemented in Spark SQL.

A *window* is a sequence of lines just long enough to count as a run. The line with the smallest hash in
each window becomes a fingerprint, so two copies of a run are guaranteed to share one for each of their
windows (Schleimer, Wilkerson and Aiken, 2003). Positions are joined on their fingerprint and extended
left and right into windows. Windows are grouped by content rather than compared pairwise, so a
passage with a million copies costs a million rows. Overlapping windows together cover the whole run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.expressions import elements_between, bind_once
from chronomart.llm.frames import document_key, join_results, unused_column_name
from chronomart.llm.words import WHITESPACE_CHARS, WORD_PATTERN, word_count
from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.scratch import materialize


@dataclass(frozen=True)
class MinRunLength:
    """Threshold for consecutive lines to count as a run: at least ``lines`` lines or ``words`` words."""

    lines: int = 3
    words: int = 50

    @property
    def window_lines(self) -> int:
        """Maximum lines per window. At least two, so that windows span the blank lines within a run."""
        return max(self.lines, 2)

    def is_reached_by(self, lines: Column) -> Column:
        n_words = F.aggregate(
            lines, F.lit(0).cast("long"), lambda acc, line: acc + line["words"]
        )
        return (F.size(lines) >= self.lines) | (n_words >= self.words)


# Boilerplate is often a single short line, which a higher threshold would keep no matter how often it occurs.
SINGLE_LINE = MinRunLength(lines=1)


def remove_repeated_runs(
    docs: DataFrame,
    min_run: MinRunLength = MinRunLength(),
    output_col: str = "removed_lines",
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts at an earlier position in the corpus.

    Positions are ordered by ``doc_id`` (nulls first) and then by line, so duplicates within a text are
    removed too and the first occurrence of every line is kept. Lines are trimmed and compared by a
    64-bit hash. Blank lines do not interrupt a run, and are removed with it if they fall inside it.

    Returns every input row, with the zero-based numbers of its removed lines in ``output_col``.
    A null text stays null, and a text that loses all its lines becomes empty. Rows with the same id and
    text are treated as one document: they are not duplicates of each other, and all get the same result.
    """
    fingerprints = bind_once(
        _parse_lines(F.col("text")), lambda lines: _winnow(lines, min_run)
    )
    keyed_docs = docs.select(document_key(), "text")
    positions = materialize(
        keyed_docs.select("document", F.inline(fingerprints)), "line-fingerprints"
    )
    hot_keys = HotKeys(positions, ["fingerprint"])
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    matched = lookup_join(
        positions,
        shared_fingerprints,
        ["fingerprint"],
        ["document", "around"],
        "left_semi",
        hot=hot_keys,
    )
    duplicate_windows = _find_duplicate_windows(
        materialize(_extend(matched, min_run), "line-windows")
    )

    line_numbers = F.flatten(F.collect_set(F.sequence("first", "last")))
    removals = duplicate_windows.groupBy("document").agg(
        F.sort_array(F.array_distinct(line_numbers)).alias(output_col)
    )
    joined = join_results(
        docs, materialize(removals, "line-removals"), "left", document_key()
    )
    removed_lines = F.col(output_col)
    return joined.withColumns(
        {
            "text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
                _remove_lines(F.col("text"), removed_lines)
            ),
            output_col: F.coalesce(removed_lines, F.array()),
        }
    )


def drop_repeated_runs(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove duplicate runs from ``docs``, and drop documents left with no words as a result."""
    removed_col = unused_column_name(docs)
    deduplicated = remove_repeated_runs(docs, min_run, removed_col)
    return deduplicated.filter(
        (F.size(removed_col) == 0) | F.col("text").rlike(WORD_PATTERN)
    ).drop(removed_col)


def _parse_lines(text: Column) -> Column:
    def parse_line(line: Column, line_number: Column) -> Column:
        line_hash = F.xxhash64(F.btrim(line, F.lit(WHITESPACE_CHARS)))
        return F.struct(
            line_number.alias("number"),
            line_hash.alias("hash"),
            word_count(line).alias("words"),
        )

    return F.filter(
        F.transform(F.split(text, "\n"), parse_line), lambda line: line["words"] > 0
    )


def _winnow(lines: Column, min_run: MinRunLength) -> Column:
    """Select each line whose hash is the rightmost minimum of a window, along with the lines of all such windows."""
    offsets = range(1, min_run.window_lines)

    def count_leading_true(conditions: list[Column]) -> Column:
        flags = F.array(
            *(F.coalesce(condition, F.lit(False)) for condition in conditions),
            F.lit(False),
        )
        return F.array_position(flags, False).cast("int") - 1

    def build_candidate(line: Column, index: Column) -> Column:
        left = count_leading_true(
            [F.get(lines, index - offset)["hash"] >= line["hash"] for offset in offsets]
        )
        right = count_leading_true(
            [F.get(lines, index + offset)["hash"] > line["hash"] for offset in offsets]
        )
        context = elements_between(lines, index - left, index + right)
        return F.struct(
            line["hash"].alias("fingerprint"), left.alias("at"), context.alias("around")
        )

    return F.filter(
        F.transform(lines, build_candidate),
        lambda candidate: min_run.is_reached_by(candidate["around"]),
    )


def _extend(positions: DataFrame, min_run: MinRunLength) -> DataFrame:
    """Expand each fingerprint position into every window in which it has the minimum hash."""
    extents = [
        F.struct(F.lit(left).alias("left"), F.lit(right).alias("right"))
        for left in range(min_run.window_lines)
        for right in range(min_run.window_lines - left)
    ]
    index, left, right, window = map(F.col, ("at", "left", "right", "window"))
    return (
        positions.select("*", F.inline(F.array(*extents)))
        .filter((left <= index) & (index + right < F.size("around")))
        .withColumn(
            "window",
            F.slice("around", F.greatest(index - left, F.lit(0)) + 1, left + right + 1),
        )
        .filter(min_run.is_reached_by(window))
        .select(
            F.xxhash64(window["hash"]).alias("content"),
            "document",
            F.array_min(window["number"]).alias("first"),
            F.array_max(window["number"]).alias("last"),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct("document", "first")
    counts = windows.groupBy("content").agg(
        F.min(position).alias("earliest"), F.count("*").alias("copies")
    )
    duplicates = counts.filter(F.col("copies") > 1).drop("copies")
    return lookup_join(
        windows,
        duplicates,
        ["content"],
        ["document", "first"],
        "inner",
        position > F.col("earliest"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indexes = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indexes, lambda index: lines[index]), "\n"
        )

    return bind_once(F.split(text, "\n"), join_remaining_lines)
