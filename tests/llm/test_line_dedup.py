from random import Random

import pytest

from freshet.llm.line_dedup import remove_repeated_runs
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_words,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df


def brute_force(rows, min_lines, min_words):
    """Yield the expected deduplicated rows by checking every run of consecutive lines, without fingerprinting."""
    seen = set()
    for doc_id, text in rows:
        lines = [
            (line_number, line.strip())
            for line_number, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        removed = set()
        for start in range(len(lines)):
            for end in range(start, len(lines)):
                run = tuple(line for _, line in lines[start : end + 1])
                if run in seen and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    removed |= set(range(lines[start][0], lines[end][0] + 1))
                seen.add(run)
        yield doc_id, "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed
        ), sorted(removed)


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 6), (5, 9)])
def test_winnowing_matches_brute_force(spark, min_lines, min_words):
    rng = Random(min_lines)
    lines = [
        "",
        "menu",
        " menu\r",
        "b",
        "c",
        "d e",
        "f g h",
        "one two three four five six",
        *"ijkl",
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, range(12, 0, -1), k=rng.randint(0, 25))))
        for doc_id in range(150)
    ]
    deduplicated_df = remove_repeated_runs(
        create_df(spark, DOCUMENT_SCHEMA, rows), min_lines, min_words
    )
    assert_rows_equal(deduplicated_df, list(brute_force(rows, min_lines, min_words)))


def test_deduplicates_known_examples_and_edge_cases(spark):
    passage = random_words(Random(0), 51)
    cases = [
        (1, "menu\nalone", None),
        (2, f"menu\na\nb\n{passage}\ntail", None),
        (3, "own\nmenu\n\n a \nb\nend", ("own\nend", [1, 2, 3, 4])),
        (4, f"other\n{passage}\ntail\nmenu", ("other\nmenu", [1, 2])),
        (5, passage.replace(" ", " \t", 9), ("", [0])),
        (6, "again\n" * 30_000 + "end", ("again\nend", list(range(1, 30_000)))),
        *[(7, "x\ny\nz", None)] * 2,
        (None, "p\nq\nr", None),
        (-1, "p\nq\nr\ns", ("s", [0, 1, 2])),
        *[
            (8, None, None),
            (9, "", None),
            (10, "\n\n\n\n\n", None),
            (11, "\n\n\n\n\n", None),
        ],
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, DOCUMENT_SCHEMA, [case[:2] for case in cases]
    )
    deduplicated_df = remove_repeated_runs(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "removed_lines"]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "removed_lines", "row", "lines"),
        [
            (doc_id, *(expected or (text, [])), "row", "lines")
            for doc_id, text, expected in cases
        ],
    )
    assert (
        "Python" not in (plan := get_executed_plan(deduplicated_df))
        and "Arrow" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(create_df(spark, DOCUMENT_SCHEMA, [])).collect() == []
