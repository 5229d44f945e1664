"""Reference implementations of run detection and conversation repair that follow their definitions directly."""

import hashlib
import heapq
import re
from itertools import pairwise

from tests.llm.corpus import split_words


def periodic_runs(words, min_words=24, min_periods=3):
    """Return ``(start, length, period)`` for every periodic run, checking each period at each position."""
    min_period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        match_mask = bytes(a == b for a, b in zip(words, words[period:]))
        for match in re.finditer(b"\1+", match_mask):
            if len(match[0]) + period >= max(min_words, min_periods * period):
                min_period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def marked(turns):
    """Sort ``(turn, role, text)`` rows and yield each as ``(turn, role, text, fault)``."""
    rows = [(turn, role or "", text or "") for turn, role, text in turns]
    seen = set()
    for turn, role, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        words = split_words(text)
        is_truncated = words and words[-1][-1] not in ".!?"
        faults = {
            "blank": not words,
            "duplicate": (role, text) in seen,
            "truncated": is_truncated,
        }
        seen.add((role, text))
        yield turn, role, text, next(
            (fault for fault, applies in faults.items() if applies), None
        )


def find_min_cost_repair(rows, rerole=2, delete=3, insert=2, truncated=1):
    """Return ``(cost, audit, repaired turns)`` for ``marked`` rows, searching edits by cost, then lexicographically."""
    queue, visited = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, position, role_initials, turns = heapq.heappop(queue)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, list(turns)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or visited.setdefault((position, role_initials[-1:]), audit) != audit
        ):
            continue
        edits = [("I", insert, 0, (role, "")) for role in ("user", "assistant")]
        if position < len(rows):
            _, original_role, text, fault = rows[position]
            edits.append(("D", delete, 1, None))
            if fault in (None, "truncated"):
                penalty = truncated * bool(fault)
                edits.append(("K", penalty, 1, (original_role, text)))
                edits += [
                    ("R", rerole + penalty, 1, (role, text))
                    for role in ("user", "assistant")
                ]
        for edit_code, edit_cost, rows_consumed, turn in edits:
            next_state = (
                (role_initials + (turn[0][:1] or "?"), (*turns, turn))
                if turn
                else (role_initials, turns)
            )
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + rows_consumed,
                    *next_state,
                ),
            )


def build_repair_report_row(turns):
    """Build the repair report row for one conversation."""
    rows = list(marked(turns))
    cost, audit, repaired = find_min_cost_repair(rows)
    turn_numbers = {row[0] for row in rows} - {None}
    faults = [row[3] for row in rows]
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }
