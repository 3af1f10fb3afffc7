from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import PySparkException

from freshet.jobs.pricebook.materials import validate_datetimes
from freshet.operators.inference import convert_time_columns, infer_types
from freshet.operators.typed_times import FORMATS, parse_free_text_times
from tests.support import assert_rows_equal, create_df, run_sql


def infer_with_strptime(text):
    """Return (is valid, format number, timestamp) using ``strptime`` as the reference parser.

    Repeated spaces and space-padded days are rejected first, because ``strptime`` would accept them.
    """
    if text and text == " ".join(text.split()) and "- " not in text:
        for format_number, fmt in enumerate(FORMATS, start=1):
            try:
                return True, format_number, datetime.strptime(text, fmt)
            except ValueError:
                continue
    return False, None, None


def test_free_text_time_parsing_matches_strptime(spark):
    rng = Random(0)
    texts = [
        None,
        "",
        "junk",
        "2023-02-29",
        "0000-01-01",
        "2024-01-01\n",
        "2024-1-1 0:0:0 AM",
        "1/1/2024 24:00",
    ]
    for fmt in FORMATS * 40:
        text = (datetime(2023, 1, 1) + timedelta(seconds=rng.uniform(0, 6e7))).strftime(
            fmt
        )
        pos = rng.randrange(len(text))
        # Synthetic typos: a deleted character, a substituted character and a trailing space.
        typos = [
            text[:pos] + text[pos + 1 :],
            text[:pos] + rng.choice("039") + text[pos + 1 :],
            text + " ",
        ]
        texts += [text, text.lower(), text.upper(), *typos]
    parsed_df = parse_free_text_times(
        create_df(spark, "text string", zip(texts)), "text"
    )
    assert_rows_equal(parsed_df, [(text, *infer_with_strptime(text)) for text in texts])


def test_sample_last_counted_times_match_strptime(spark, sample_dir):
    materials = run_sql(
        sample_dir, "SELECT id, last_counted FROM materials"
    ).to_pylist()
    assert_rows_equal(
        validate_datetimes(spark, sample_dir),
        [(row["id"], *infer_with_strptime(row["last_counted"])) for row in materials],
    )


def test_infers_first_type_compatible_with_all_values(spark):
    columns = {
        "a": ["1", "-20", None],
        "b": ["1", "9" * 19],
        "c": ["TRUE", "false"],
        "d": ["1", "true"],
        "e": [None],
    }
    cells_df = create_df(
        spark,
        "name string, cell_value string",
        [(name, text) for name in columns for text in columns[name]],
    )
    assert_rows_equal(
        infer_types(cells_df, ["name"]),
        [
            ("a", "bigint", 2),
            ("b", "double", 2),
            ("c", "boolean", 2),
            ("d", "string", 2),
            ("e", "string", 0),
        ],
    )


def test_converts_column_if_any_value_is_a_timestamp(spark):
    df = create_df(
        spark,
        "`seen.on` string, code string",
        [*[("junk", "2024-13-01")] * 30, ("2024-05-01T10:00:00.9-04:00", None)],
    )
    assert_rows_equal(
        convert_time_columns(df),
        [*[(None, "2024-13-01")] * 30, (datetime(2024, 5, 1, 10), None)],
    )
    with pytest.raises(PySparkException, match="junk"):
        convert_time_columns(df, strict=True).collect()
