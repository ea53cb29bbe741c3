"""Test that strict JSON parsing matches Python's parser. The malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quoteloom.functions.json_values import variant_string, with_json
from tests.brute_force import json_kind, parse_json
from tests.builders import make_archive_lines_df, collect_rows

EDGE_CASE_JSON_TEXTS = [
    '{"n": 1, "n": "x"}',
    '{"n": "x", "n": 2}',
    '{"n": 1, "n": null}',
    '{"n": 1, "n": {"a": 1, "a": 2}}',
    '{"i": 1, "i": 2.0}',
    '{"s": "a", "s": 1}',
    '{"\\u006e": 5, "N": 6}',
    '{"n": 1} x',
    '{"n": 1}{"n": 2}',
    '{"n": 1},{"n": 2}',
    '{"n": 1}}',
    '{"n": 1}]',
    '1,"complete":true}',
    '1],"complete":true}',
    '1,"other":2',
    '{"n": 1,}',
    '{"n": NaN}',
    '{"n": "NaN"}',
    '{"n": 01}',
    '{"n": +1}',
    "{'n': 1}",
    '{"s": "tab\there"}',
    '{"s": "\\q"}',
    '{"s": "}", "n": 3}',
    ' \r\n\t{"n": 1e2, "i": 1e2} \n',
    '{"n": 1e999, "i": 9223372036854775807}',
    '{"n": 123456789012345678901234567890123456789012, "i": 9223372036854775808}',
    '{"n": "", "i": "", "s": ""}',
    '{"n": true, "i": [1], "s": {"s": "x"}}',
    '{"_flawed": "x", "n": 4}',
    '[{"n": 1}]',
    '\N{ZERO WIDTH NO-BREAK SPACE}{"n": 1}',
    "true",
    "truex",
    "null",
    "-0.5",
    "1 2",
    '"text"',
    "[]",
    "{}",
    "",
    " ",
    "}",
]

KEYS = st.sampled_from(["n", "i", "s", "other"])
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(KEYS, children),
    max_leaves=4,
)


@st.composite
def damaged_objects(draw):
    """Generate a JSON object string that may have duplicate keys, deleted characters or inserted punctuation."""
    members = draw(st.lists(st.tuples(KEYS, VALUES), max_size=5))
    text = (
        "{" + ", ".join(f'"{key}": {json.dumps(value)}' for key, value in members) + "}"
    )
    offset = draw(st.integers(0, len(text)))
    insertion = draw(st.sampled_from(["", "", "", ",", "}", "]", '"', " "]))
    return (
        text[:offset]
        + insertion
        + text[offset + draw(st.sampled_from([0, 0, 0, 1, 1000])) :]
    )


def assert_matches_python_parser(spark, texts):
    fields = {"n": "double", "i": "bigint", "s": "variant"}
    parsed_df = with_json(
        make_archive_lines_df(spark, texts), "found", col("line_text"), fields
    )
    actual_df = parsed_df.select("line_id", "found.*").withColumn(
        "s", variant_string(col("s"))
    )
    for text, row in zip(texts, collect_rows(actual_df, "line_id"), strict=True):
        value = parse_json(text)
        n, i, s = (
            value.get(key) if isinstance(value, dict) else None for key in fields
        )
        assert row["json_kind"] == json_kind(value), text
        assert row["n"] == (float(n) if json_kind(n) == "number" else None), text
        assert row["i"] == (
            i if type(i) is int and -(2**63) <= i < 2**63 else None
        ), text
        assert row["s"] == (
            s.encode(errors="replace").decode() if isinstance(s, str) else None
        ), text


def test_edge_cases_match_python_parser(spark):
    assert_matches_python_parser(spark, EDGE_CASE_JSON_TEXTS)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(damaged_objects(), min_size=10, max_size=40))
def test_generated_inputs_match_python_parser(spark, texts):
    assert_matches_python_parser(spark, texts)
