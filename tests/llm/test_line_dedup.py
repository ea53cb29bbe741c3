"""Tests that line deduplication removes aligned duplicate blocks from later documents and nothing else."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import queries
from quoteloom.llm.alignment import patience_diff
from quoteloom.llm.line_dedup import MIN_BLOCK_CHARS, dedup_lines, drop_repeated_lines
from tests.builders import collect_rows, session_settings
from tests.llm.helpers import (
    MULTI_PARTITION_CONF,
    make_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

A, B, C, D, E, F, G, H = (prose(seed, 12) for seed in range(8))
VERSE_LINES = [f"verse {i}" for i in range(30)]


def text(*lines):
    return "\n".join(lines)


def test_patience_diff_anchors_on_unique_items():
    left, right = "x}}a}b", "a}b}}x"
    assert patience_diff(left, right) == [(3, 0), (4, 1), (5, 2)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_patience_diff_returns_maximal_common_subsequence(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    bounds = [(-1, -1), *matches, (len(left), len(right))]
    for (left_start, right_start), (left_stop, right_stop) in zip(bounds, bounds[1:]):
        assert left_start < left_stop and right_start < right_stop
        assert set(left[left_start + 1 : left_stop]).isdisjoint(
            right[right_start + 1 : right_stop]
        )


def test_dedup_lines_matches_hand_computed_cases(spark):
    long_doc_lines = [
        f"line {i} of a very long document, which someone copies" for i in range(3_000)
    ]
    cases = {
        1: (text(A, "Yes.", B, C, A), text(A, "Yes.", B, C, A)),
        2: (text(A, "Yes.", B, C, A), ""),
        3: (text(D, "Yes.", E), text(D, "Yes.", E)),
        4: (text(F, A, "Yes.", G), text(F, G)),
        5: (text(C, B, H, B), H),
        6: (text("", f"  {B}\r", "", C, "", "end"), text("", "", "end")),
        7: (text(*VERSE_LINES), text(*VERSE_LINES)),
        8: (
            text("own", *VERSE_LINES[5:20], D, "mine", VERSE_LINES[25]),
            text("own", "mine", VERSE_LINES[25]),
        ),
        9: ("tiny", "tiny"),
        10: ("tiny", ""),
        11: (None, None),
        12: ("", ""),
        13: ("\n \n", "\n \n"),
        14: (text(*long_doc_lines), text(*long_doc_lines)),
        15: (text("backwards", *reversed(long_doc_lines)), "backwards"),
    }
    rows = [(doc_id, before) for doc_id, (before, _) in cases.items()]
    id_edge_cases = [
        (4, cases[4][0]),
        (20, text("twin", prose(20, 12))),
        (20, text(prose(20, 12), A)),
        (None, A),
    ]
    with session_settings(spark, MULTI_PARTITION_CONF):
        actual = collect_rows(
            dedup_lines(
                with_conflicting_columns(make_documents_df(spark, rows + id_edge_cases))
            ),
            "doc_id",
            "text",
        )
    expected = [(doc_id, after) for doc_id, (_, after) in cases.items()]
    expected += [(4, text(F, G)), id_edge_cases[1], (20, prose(20, 12)), (None, A)]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert {(row["id"], row["digest"], row["lost"], row["a.b"]) for row in actual} == {
        ("mine",) * 4
    }
    (multi_block_row,) = (row for row in actual if row["doc_id"] == 8)
    assert multi_block_row["removed_lines"] == 16
    assert [tuple(block.values()) for block in multi_block_row["removed_blocks"]] == [
        (1, 15, 7),
        (16, 16, 3),
    ]


def test_removes_duplicate_block_whose_lines_first_appeared_separately(spark):
    menu = VERSE_LINES[:8]
    originals = [
        text(f"note {i}", line) for i, line in enumerate([*menu, A, "up", "down"])
    ]
    originals.append(text(*menu))
    duplicate_cases = {
        text(*menu): "",
        text("before", *menu[1:7], "after"): text("before", "after"),
        text("up", A, "down"): text("up", "down"),
        text("own", "up", A, "down"): "own",
        text(*menu[2:4]): "",
        text("mine", *menu[5:7]): text("mine", *menu[5:7]),
    }
    with session_settings(spark, MULTI_PARTITION_CONF):
        actual = collect_rows(
            dedup_lines(
                make_documents_df(spark, enumerate([*originals, *duplicate_cases]))
            ),
            "doc_id",
        )
    assert [row["text"] for row in actual] == [*originals, *duplicate_cases.values()]
    assert actual[len(originals)]["removed_blocks"] == [
        {"first_line": 0, "last_line": 7, "seen_in": 11}
    ]


def test_low_cardinality_lines_match_brute_force(spark):
    rng = Random(0)
    choices = [letter * size for letter, size in zip("abcdefg", (1, 1, 2, 2, 3, 3, 6))]
    corpus = [rng.choices(choices, k=rng.randint(1, 14)) for _ in range(150)]
    actual = collect_rows(
        dedup_lines(
            make_documents_df(spark, enumerate(text(*lines) for lines in corpus)), 6
        ),
        "doc_id",
    )
    seen = set()
    for lines, result in zip(corpus, actual, strict=True):
        spans = [
            range(start, stop)
            for stop in range(len(lines) + 1)
            for start in range(stop)
        ]
        blocks = {span: tuple(lines[i] for i in span) for span in spans}
        eligible_spans = [
            span
            for span in spans
            if len("".join(blocks[span])) >= 6 or len(span) == len(lines)
        ]
        removed = {i for span in eligible_spans if blocks[span] in seen for i in span}
        assert result["text"] == text(
            *(line for i, line in enumerate(lines) if i not in removed)
        )
        seen.update(blocks.values())


def test_removes_short_block_with_document_frequency_above_chance(spark):
    boilerplate = "All rights reserved."
    rare_line = "Two documents say this."
    repeated_line = "One document sings this."
    rows = [
        (n, text(boilerplate, f"note {n}", "Yes.", f"end {n}", "Home", "Help", "Login"))
        for n in range(40)
    ]
    expected = [
        rows[0],
        *((n, text(f"note {n}", "Yes.", f"end {n}")) for n in range(1, 40)),
    ]
    rare_rows = [
        (40, text(*(f"filler {n}" for n in range(1_000)))),
        (41, text(rare_line, "own", *[repeated_line] * 20)),
    ]
    rare_rows += [(42, text(repeated_line, "mine", rare_line))] * 20
    with session_settings(spark, MULTI_PARTITION_CONF):
        actual = collect_rows(
            dedup_lines(make_documents_df(spark, rows + rare_rows)), "doc_id"
        )
    assert [(row["doc_id"], row["text"]) for row in actual] == expected + rare_rows
    assert [tuple(block.values()) for block in actual[1]["removed_blocks"]] == [
        (0, 0, 0),
        (4, 6, 0),
    ]


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rows = [(doc_id, text(f"note {doc_id}", A, B)) for doc_id in range(500)] + [
        (500, text(A, B)),
        (501, None),
    ]
    deduped_df = drop_repeated_lines(make_documents_df(spark, rows))
    assert deduped_df.columns == ["doc_id", "text"]
    assert [row["text"] for row in collect_rows(deduped_df, "doc_id")] == [
        rows[0][1],
        *(f"note {n}" for n in range(1, 500)),
        None,
    ]


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0


def test_query_removes_all_long_duplicates_and_keeps_unseen_lines(spark, data_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.deduplicated_lines(spark, data_dir))
    }
    seen = set()
    for doc in sorted(
        read_table_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        lines, result = doc["text"].split("\n"), results_by_id.pop(doc["doc_id"])
        removed = {
            i
            for block in result["removed_blocks"]
            for i in range(block["first_line"], block["last_line"] + 1)
        }
        duplicates = {i for i, line in enumerate(lines) if line.strip() in seen}
        assert (
            {i for i in duplicates if len(lines[i].strip()) >= MIN_BLOCK_CHARS}
            <= removed
            <= duplicates
        )
        assert result["text"] == text(
            *(line for i, line in enumerate(lines) if i not in removed)
        )
        seen.update(line.strip() for line in lines)
    assert not results_by_id
