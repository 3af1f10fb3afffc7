"""Deduplicate runs of lines with winnowing (Schleimer et al., 2003), using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from freshet.operators.keys import lookup_join
from freshet.workspace import materialize, temporary_steps


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove all but the first occurrence of every run of at least ``min_lines`` lines or ``min_words`` words.

    Occurrences are ordered by ``doc_id``, nulls first, then by position in the text. Lines are compared
    by a 64-bit hash after normalising whitespace. Blank lines neither count towards a run nor end it.

    1. Take the shortest qualifying run starting at each line as a window, and its minimum hash as a
       fingerprint. Every occurrence of a qualifying run contains a full window, so they share a fingerprint.
    2. Join positions on their fingerprint and drop those whose fingerprint is unique.
    3. Extend the remaining positions left and right to the minimum length and group them by run hash.
       Compare each with only the earliest in its group, which avoids an all-pairs comparison.
    4. Remove the later occurrences. They overlap, so together they cover longer duplicate runs in full.

    Returns all rows and columns of ``docs``, with the updated ``text`` and the zero-based ``removed_lines``.
    Texts with no lines removed are unchanged, including null and empty ones; texts with all lines removed
    become empty. Rows with the same id and text count as one occurrence and get the same result.
    Different texts with the same id are ordered by their hash.
    """
    exprs = _LineRunExpressions(min_lines, min_words)
    doc_key = struct("doc_id", xxhash64("text").alias("digest")).alias("doc")
    with temporary_steps(docs.sparkSession) as persist_result:
        hashed = materialize(docs.select(doc_key, exprs.hashed_lines().alias("lines")))
        positions = materialize(hashed.select("doc", inline(exprs.fingerprints())))
        duplicate_fingerprints = (
            positions.groupBy("fingerprint").count().filter("count > 1")
        )
        matched = lookup_join(
            positions, duplicate_fingerprints, ["fingerprint"], "semi"
        )
        anchors = matched.groupBy("doc").agg(collect_set("anchor").alias("anchors"))
        runs = materialize(
            lookup_join(hashed, anchors, ["doc"], "inner").select(
                "doc", inline(exprs.extensions())
            )
        )
        earliest = runs.groupBy("run").agg(
            F.min(struct("doc", "first")).alias("earliest")
        )
        duplicate_runs = lookup_join(
            runs, earliest, ["run"], "semi", "struct(doc, first) > earliest"
        )
        line_numbers = duplicate_runs.select(
            "doc", explode(sequence("first", "last")).alias("number")
        )
        removed = persist_result(
            line_numbers.groupBy("doc").agg(
                array_sort(collect_set("number")).alias("removed")
            )
        )
    # The removed lines grow with the corpus, so force a sort-merge join instead of a broadcast.
    return _drop_lines(
        lookup_join(
            docs.select(struct("*").alias("row"), doc_key),
            removed.hint("merge"),
            ["doc"],
        )
    )


def _drop_lines(df: DataFrame) -> DataFrame:
    with_lines = df.withColumn(
        "lines", when(col("removed").isNotNull(), split("row.text", "\n"))
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    )
    text = when(col("removed").isNull(), col("row.text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("removed_lines", coalesce("removed", array()))
    )
    return with_lines.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _LineRunExpressions:
    """Column expressions over a document's ``lines``. They use indexing because slicing copies the whole array."""

    min_lines: int
    min_words: int

    def hashed_lines(self) -> Column:
        """Return the line number, hash and word count of each non-blank line."""
        # Few texts need whitespace normalisation, and substring checks are much cheaper than the regex.
        text = col("text")
        needs_normalising = (
            text.contains("  ") | text.contains("\t") | text.contains("\r")
        )
        normalised = when(
            needs_normalising, regexp_replace(text, r"[ \t\r]+", " ")
        ).otherwise(text)
        trimmed = transform(split(normalised, "\n"), lambda line: trim(line))

        def build_line_struct(line: Column, line_number: Column) -> Column:
            word_count = (
                octet_length(line) - octet_length(replace(line, lit(" "))) + 1
            ).alias("words")
            return when(
                line != "",
                struct(
                    line_number.alias("number"),
                    xxhash64(line).alias("hash"),
                    word_count,
                ),
            )

        return array_compact(transform(trimmed, build_line_struct))

    def fingerprints(self) -> Column:
        """Return the distinct per-window minimum hashes, each with its line index as the anchor."""
        window_ends = f"sequence(head, least(head + {self.min_lines}, size(lines)) - 1)"
        window = f"sequence(head, get(filter({window_ends}, tail -> {self._long_enough}), 0))"
        min_hash_index = f"array_min(transform({window}, i -> struct(lines[i].hash, i AS anchor))).anchor"
        anchors = f"array_distinct(array_compact(transform(lines, (line, head) -> {min_hash_index})))"
        return expr(
            f"transform({anchors}, i -> struct(lines[i].hash AS fingerprint, i AS anchor))"
        )

    def extensions(self) -> Column:
        """Extend each anchor into qualifying runs and return their hashes and first and last line numbers."""
        # Allow runs of at least two lines, so adjacent runs overlap and cover the blank lines between them.
        max_run_lines = max(self.min_lines, 2)
        starts = f"sequence(greatest(anchor - {max_run_lines} + 1, 0), anchor)"
        ends = f"sequence(anchor, least(head + {max_run_lines}, size(lines)) - 1)"
        run_struct = """struct(
            xxhash64(transform(sequence(head, tail), i -> lines[i].hash)) AS run,
            lines[head].number AS first, lines[tail].number AS last)"""
        runs = f"transform(filter({ends}, tail -> {self._long_enough}), tail -> {run_struct})"
        return expr(
            f"flatten(transform(anchors, anchor -> flatten(transform({starts}, head -> {runs}))))"
        )

    @property
    def _long_enough(self) -> str:
        word_count = (
            "aggregate(sequence(head, tail), 0, (words, i) -> words + lines[i].words)"
        )
        return (
            f"tail - head + 1 >= {self.min_lines} OR {word_count} >= {self.min_words}"
        )
