"""Test conversation repair against a reference search over edit sequences. All chat turns are synthetic."""

import random
from dataclasses import asdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsift.llm.conversations import (
    repair_conversations,
    build_repair_report,
    repaired_exchanges,
    repaired_turns,
)
from marketsift.llm.role_edits import EditCosts, EditSearch, entries
from tests.llm import sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.tables import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]

COSTS = st.builds(EditCosts, *[st.integers(1, 5)] * 3, st.integers(0, 4))


def brute_force_edits(role_codes, costs):
    faults = {"x": "blank", **dict.fromkeys("SUAO", "truncated")}
    rows = [
        (i, code.lower(), "", faults.get(code)) for i, code in enumerate(role_codes)
    ]
    return sequences.find_min_cost_repair(rows, **asdict(costs))[1]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(12)

    def make_turn(index):
        texts = [
            f"Turn {index}.",
            f"Turn {index}? \n",
            f"Turn {index}",
            "Again!",
            rng.choice(EDGE_CASE_TEXTS),
        ]
        return (
            rng.choice([index] * 8 + [None, index + 3]),
            rng.choice(ROLES),
            rng.choice(texts),
        )

    return {
        **{
            conv_id: [make_turn(i) for i in range(1 + conv_id % 13)]
            for conv_id in range(60)
        },
        None: [(0, "user", "No id."), (1, "assistant", "Still answered.")],
        100: [(None, None, None)],
        101: [(3, "user", "The same row.")] * 50,
        102: [(-5, "system", "Only a system turn.")],
        103: [(0, "user", "long " * 200_000), (1 << 40, "assistant", "Much later.")],
        104: [(0, "user", "Cut off")] * 2 + [(1, "assistant", "Cut off")] * 9,
        105: [make_turn(i) for i in range(250)],
    }


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    random.Random(3).shuffle(rows)
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "1 AS part", "2 AS conversation"
    )


def test_all_short_sequences_get_first_min_cost_repair():
    search = EditSearch(EditCosts())
    for role_codes in (
        "".join(codes)
        for length in range(5)
        for codes in product("suaoxUA", repeat=length)
    ):
        assert search.script(role_codes)[::2] == brute_force_edits(
            role_codes, EditCosts()
        )


@given(st.text("suauaoxSUAO", min_size=1, max_size=60), st.integers(1, 9), COSTS)
@settings(deadline=None, max_examples=150)
def test_blockwise_repair_matches_full_edit_script(role_codes, block_size, costs):
    search = EditSearch(costs)
    blocks = [
        role_codes[i : i + block_size] for i in range(0, len(role_codes), block_size)
    ]
    suffix_costs = search.checkpoints([search.crossing(block) for block in blocks])
    states = [
        state for state, _ in entries(list(map(search.outcomes, blocks, suffix_costs)))
    ]
    assert "".join(
        map(search.script, blocks, states, [*suffix_costs[:-1], None])
    ) == search.script(role_codes)
    assert search.script(role_codes)[::2] == brute_force_edits(role_codes, costs)


def test_cost_vectors_in_memory_are_bounded_by_sqrt_of_row_count(monkeypatch):
    search, block_sizes = EditSearch(EditCosts()), []
    backwards = search._backwards
    monkeypatch.setattr(
        search,
        "_backwards",
        lambda rows, after: block_sizes.append(len(rows)) or backwards(rows, after),
    )
    assert search.script("ua" * 5000)[::2] == "K" * 10_000
    assert max(block_sizes) <= 101 and sum(block_sizes) < 20_000


@pytest.mark.parametrize(
    "limits", [{}, {"short_rows": 5, "short_bytes": 1000}], ids=["whole", "in blocks"]
)
def test_report_and_repaired_turns_match_reference(turns, conversations, limits):
    repairs = repair_conversations(turns, **limits)
    expected_report = [
        {"conv_id": conv_id, **sequences.build_repair_report_row(rows)}
        for conv_id, rows in conversations.items()
    ]
    assert_same_rows(build_repair_report(repairs), expected_report)
    expected_turns = [
        {"conv_id": conv_id, "turn": i, "role": role, "text": text}
        for conv_id, rows in conversations.items()
        for i, (role, text) in enumerate(
            sequences.find_min_cost_repair(list(sequences.marked(rows)))[2]
        )
    ]
    assert_same_rows(repaired_turns(repairs), expected_turns)
    assert repairs.filter("conv_id = 105").count() == (16 if limits else 1)


def expected_exchanges(conv_id, turns):
    rows = list(sequences.marked(turns))
    _, edit_script, repaired = sequences.find_min_cost_repair(rows)
    faults = (fault for *_, fault in rows)
    edits = [
        (edit, "inserted" if edit == "I" else next(faults)) for edit in edit_script
    ]
    flaws = [
        "reroled" if edit == "R" else fault for edit, fault in edits if edit != "D"
    ]
    for exchange, i in enumerate(range(len(repaired) % 2, len(repaired), 2)):
        flaw = min(filter(None, flaws[i : i + 2]), default=None)
        yield dict(
            conv_id=conv_id,
            exchange=exchange,
            prompt=repaired[i][1],
            response=repaired[i + 1][1],
            flaw=flaw,
        )


@pytest.mark.parametrize("limits", [{}, {"short_rows": 3}], ids=["whole", "in blocks"])
def test_exchanges_pair_repaired_turns_and_report_flaws(turns, conversations, limits):
    expected = [
        pair
        for conv_id, rows in conversations.items()
        for pair in expected_exchanges(conv_id, rows)
    ]
    assert {pair["flaw"] for pair in expected} == {
        None,
        "inserted",
        "reroled",
        "truncated",
    }
    exchanges = repaired_exchanges(repair_conversations(turns, **limits))
    if not limits:
        # Unsplit conversations have no block boundaries, so the shuffle that rejoins pairs is planned with empty input.
        plan = exchanges._jdf.queryExecution().executedPlan().toString()
        assert (
            plan.count("Exchange") == 2
            and "LocalTableScan <empty>" in plan.rpartition("Exchange")[2]
        )
    assert_same_rows(exchanges, expected)


def test_example_conversation_produces_expected_edits(spark):
    rows = [
        ("system", "Be brief."),
        ("assistant", "Hello"),
        ("assistant", "Hi."),
        ("user", " "),
        ("user", "Bye."),
    ]
    turns = spark.createDataFrame([(7, i, *row) for i, row in enumerate(rows)], SCHEMA)
    (repair,) = repair_conversations(turns).collect()
    assert [
        (edit.edit, edit.new_role, edit.fault, edit.cost) for edit in repair.edits
    ] == [
        ("K", "system", None, 0),
        ("R", "user", "truncated", 3),
        ("K", "assistant", None, 0),
        ("D", None, "blank", 3),
        ("K", "user", None, 0),
        ("I", "assistant", None, 2),
    ]


def test_short_conversations_shuffle_once_and_empty_input_returns_no_rows(spark, turns):
    plan = (
        build_repair_report(repair_conversations(turns))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    empty_repairs = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        build_repair_report(empty_repairs).collect()
        == repaired_turns(empty_repairs).collect()
        == []
    )
    assert repaired_exchanges(empty_repairs).collect() == []
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
