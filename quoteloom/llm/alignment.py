"""Per-document deduplication helpers: select candidate source documents and align duplicate lines with each.

Each line is a dict: `place` is its index among the document's non-blank lines, `line_no` is its index among all
lines, `size` is its character count, and `key` is its hash.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from hashlib import blake2b
from itertools import chain, groupby
from struct import pack

Match = tuple[int, int]


def patience_diff(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the matching index pairs of two sequences, in ascending order on both sides.

    Items that occur once on each side and in the same relative order are anchors, and the ranges between anchors
    are processed the same way. A range without such items falls back to matching its common prefix and suffix,
    or failing that, to pairing the n-th occurrence of an item on each side.
    """
    matches = []
    pending_ranges = [(range(len(left)), range(len(right)))]
    while pending_ranges:
        left_range, right_range = pending_ranges.pop()
        left_index, right_index = _index_positions(left, left_range), _index_positions(
            right, right_range
        )
        common = [
            (positions, right_index[item])
            for item, positions in left_index.items()
            if item in right_index
        ]
        anchors = (
            _longest_increasing_subsequence(
                [
                    (left_positions[0], right_positions[0])
                    for left_positions, right_positions in common
                    if len(left_positions) == len(right_positions) == 1
                ]
            )
            or _match_prefix_and_suffix(left, right, left_range, right_range)
            or _longest_increasing_subsequence(
                [
                    pair
                    for left_positions, right_positions in common
                    for pair in zip(left_positions, right_positions)
                ]
            )
        )
        matches += anchors
        left_start = left_range.start
        right_start = right_range.start
        for left_stop, right_stop in (
            [*anchors, (left_range.stop, right_range.stop)] if anchors else ()
        ):
            if left_start < left_stop and right_start < right_stop:
                pending_ranges.append(
                    (range(left_start, left_stop), range(right_start, right_stop))
                )
            left_start = left_stop + 1
            right_start = right_stop + 1
    return sorted(matches)


def line_windows(
    lines: Sequence[Mapping], line_count: int, min_chars: int
) -> list[dict]:
    """Return the distinct windows of consecutive `lines` with their `key`, `size`, `length` in lines and `starts`.

    The minimal windows of at least `min_chars` characters starting or ending at each line cover every block of that
    size. Smaller windows are included because they may be frequent or match another document in full. A line that
    meets the threshold alone needs no window. A window is `substantial` if any earlier document containing it is
    enough to remove it from this one.
    """
    starts, windows = defaultdict(set), {}
    for run in _iter_consecutive_runs(lines):
        backward_windows = (
            segment[::-1] for segment in _iter_minimal_windows(run[::-1], min_chars)
        )
        for segment in chain(
            _iter_minimal_windows(run, min_chars),
            backward_windows,
            _iter_undersized_windows(run, min_chars),
        ):
            if len(segment) > 1 or segment[0]["size"] < min_chars:
                digest = blake2b(
                    pack(f"<{len(segment)}q", *(line["key"] for line in segment)),
                    digest_size=8,
                ).digest()
                starts[digest].add(segment[0]["place"])
                if digest not in windows:
                    windows[digest] = {
                        "key": int.from_bytes(digest, signed=True),
                        "size": sum(line["size"] for line in segment),
                        "length": len(segment),
                        "substantial": _meets_size_threshold(
                            segment, line_count, min_chars
                        ),
                    }
    return [
        {**window, "starts": sorted(starts[digest])}
        for digest, window in windows.items()
    ]


def nominate_partners(
    lines: Sequence[Mapping],
    line_count: int,
    windows: Sequence[Mapping] | None,
    min_chars: int,
) -> list[dict]:
    """Return one record per line and candidate source document (`partner`) to align it against.

    `lines` are the lines that also occur in an earlier document, in order, with their corpus frequency (`uses`) and
    earliest document (`first`). The rarest line in a consecutive run best identifies the run's source. A run may have
    several sources, so the rarest line in each minimal removable window also contributes a candidate.

    Lines first seen in different documents cannot identify the one that contains them together. Each duplicate in
    `windows` therefore adds its earliest document too, and the line at its `start` records the match length as `known`.
    """
    candidates, known_lengths = {}, defaultdict(int)
    lines_by_pos = {line["place"]: line for line in lines}
    for window in windows or ():
        source_doc, start, length = window["partner"], window["start"], window["length"]
        candidates.update(
            {
                (source_doc, pos): lines_by_pos[pos]
                for pos in range(start, start + length)
            }
        )
        known_lengths[source_doc, start] = max(known_lengths[source_doc, start], length)
    for run in _iter_consecutive_runs(lines):
        if not _meets_size_threshold(run, line_count, min_chars):
            continue
        for segment in [
            run,
            *_iter_minimal_windows(run, min_chars),
            *_iter_minimal_windows(run[::-1], min_chars),
        ]:
            source_doc = min(segment, key=lambda line: (line["uses"], -line["first"]))[
                "first"
            ]
            candidates.update({(source_doc, line["place"]): line for line in segment})
    return [
        {**line, "partner": source_doc, "known": known_lengths[source_doc, pos]}
        for (source_doc, pos), line in candidates.items()
    ]


def common_blocks(lines: Sequence[Mapping], line_count: int, min_chars: int) -> dict:
    """Return a document's duplicate `blocks` and a per-line removal mask (`lost`) that ends with the last block.

    `lines` must be sorted by `partner` and position, each with its positions in that partner as `theirs`. If the
    partner repeats lines, the diff may split a `known` window, so each such window is also added as its own block.
    """
    blocks = []
    for source_doc, group in groupby(lines, lambda line: line["partner"]):
        lines_by_pos = {line["place"]: line for line in group}
        matches = enumerate(sorted(_align(list(lines_by_pos.values()))))
        for _, consecutive_matches in groupby(
            matches, lambda item: (item[1][0] - item[0], item[1][1] - item[0])
        ):
            block = [lines_by_pos[pos] for _, (pos, _) in consecutive_matches]
            if _meets_size_threshold(block, line_count, min_chars):
                first_line = block[0]["line_no"]
                last_line = block[-1]["line_no"]
                blocks.append(
                    {
                        "first_line": first_line,
                        "last_line": last_line,
                        "seen_in": source_doc,
                    }
                )
        for pos, line in lines_by_pos.items():
            if line["known"]:
                last_line = lines_by_pos[pos + line["known"] - 1]["line_no"]
                blocks.append(
                    {
                        "first_line": line["line_no"],
                        "last_line": last_line,
                        "seen_in": source_doc,
                    }
                )
    selected_blocks, removal_mask = [], []
    for block in sorted(
        blocks,
        key=lambda block: (block["first_line"], -block["last_line"], block["seen_in"]),
    ):
        if block["last_line"] >= len(removal_mask):
            selected_blocks.append(block)
            removal_mask += [
                line_no >= block["first_line"]
                for line_no in range(len(removal_mask), block["last_line"] + 1)
            ]
    return {"blocks": selected_blocks, "lost": removal_mask}


def _align(lines: Sequence[Mapping]) -> list[Match]:
    """Return (document, source) position pairs, recursively diffing moved or repeated lines left unmatched.

    Splitting the unmatched lines in half keeps the cost near O(n log n) even if the lines are in reverse order.
    """
    doc_positions, doc_keys = _build_diff_sequence(
        {line["place"]: line["key"] for line in lines}
    )
    source_index = {line["key"]: line["theirs"] for line in lines}
    source_positions, source_keys = _build_diff_sequence(
        {pos: key for key, positions in source_index.items() for pos in positions}
    )
    matches = {
        doc_positions[i]: source_positions[j]
        for i, j in patience_diff(doc_keys, source_keys)
    }
    unmatched = [line for line in lines if line["place"] not in matches]
    halves = (unmatched[: len(unmatched) // 2], unmatched[len(unmatched) // 2 :])
    return [
        *matches.items(),
        *(match for half in halves if half for match in _align(half)),
    ]


def _build_diff_sequence(
    keys_by_pos: Mapping[int, int],
) -> tuple[list[int | None], list[Hashable]]:
    """Return positions and keys in position order, with a unique sentinel for each gap so that gaps never match."""
    positions, items = [], []
    for pos in sorted(keys_by_pos):
        if pos and pos - 1 not in keys_by_pos:
            positions.append(None)
            items.append(object())
        positions.append(pos)
        items.append(keys_by_pos[pos])
    return positions, items


def _iter_consecutive_runs(lines: Sequence[Mapping]) -> Iterator[list[Mapping]]:
    for _, group in groupby(enumerate(lines), lambda item: item[1]["place"] - item[0]):
        yield [line for _, line in group]


def _meets_size_threshold(
    block: Sequence[Mapping], line_count: int, min_chars: int
) -> bool:
    return len(block) == line_count or sum(line["size"] for line in block) >= min_chars


def _iter_minimal_windows(
    run: Sequence[Mapping], min_chars: int
) -> Iterator[Sequence[Mapping]]:
    """Yield the shortest window of at least `min_chars` characters starting at each line, where one exists."""
    stop = char_count = 0
    for start, line in enumerate(run):
        while char_count < min_chars and stop < len(run):
            stop, char_count = stop + 1, char_count + run[stop]["size"]
        if char_count < min_chars:
            return
        yield run[start:stop]
        char_count -= line["size"]


def _iter_undersized_windows(
    run: Sequence[Mapping], min_chars: int
) -> Iterator[Sequence[Mapping]]:
    """Yield all windows with fewer than `min_chars` characters."""
    for start in range(len(run)):
        char_count = 0
        for last in range(start, len(run)):
            char_count += run[last]["size"]
            if char_count >= min_chars:
                break
            yield run[start : last + 1]


def _index_positions(
    items: Sequence[Hashable], index_range: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos in index_range:
        positions[items[pos]].append(pos)
    return positions


def _match_prefix_and_suffix(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_range: range,
    right_range: range,
) -> list[Match]:
    max_matches = min(len(left_range), len(right_range))
    prefix_len = 0
    suffix_len = 0
    while (
        prefix_len < max_matches
        and left[left_range[prefix_len]] == right[right_range[prefix_len]]
    ):
        prefix_len += 1
    while (
        prefix_len + suffix_len < max_matches
        and left[left_range[~suffix_len]] == right[right_range[~suffix_len]]
    ):
        suffix_len += 1
    return [
        *zip(left_range[:prefix_len], right_range[:prefix_len]),
        *zip(
            left_range[len(left_range) - suffix_len :],
            right_range[len(right_range) - suffix_len :],
        ),
    ]


def _longest_increasing_subsequence(pairs: Sequence[Match]) -> list[Match]:
    """Return the longest sequence of pairs that increases in both coordinates, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in sorted(pairs):
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
