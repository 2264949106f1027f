"""Test conversation repair against brute-force enumeration of edits. All turns are synthetic."""

import re
from hashlib import sha256
from itertools import groupby, pairwise, product
from random import Random

import pytest

from cardsignal.llm.conversations import repair_conversations, repair_report
from cardsignal.llm.edit_lattice import END_MARKER, EditLattice

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"


def enumerate_repairs(rows, role_codes="", consecutive_inserts=0):
    """Yield (cost, audit, turns) per repair of (role, text, fault) rows, with at most 2 consecutive inserts."""
    if not re.fullmatch("s?(ua)*u?", role_codes):
        return
    if not rows and re.fullmatch("(s?(ua)+)?", role_codes):
        yield 0, "", []
    edits = [
        ("I", 2, [(role, "")])
        for role in ("user", "assistant")
        if consecutive_inserts < 2
    ]
    if rows:
        role, text, fault = rows[0]
        edits.append(("D", 3, []))
        if fault in "-t":
            edits.append(("K", int(fault == "t"), [(role, text)]))
            edits += [
                ("R", 2 + (fault == "t"), [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
    for op, edit_cost, turns in edits:
        next_codes = role_codes + "".join(role[:1] or "?" for role, _ in turns)
        args = (
            (rows, next_codes, consecutive_inserts + 1)
            if op == "I"
            else (rows[1:], next_codes)
        )
        for cost, audit, remaining_turns in enumerate_repairs(*args):
            yield edit_cost + cost, op + audit, turns + remaining_turns


def brute_force_report(rows):
    """Compute the expected repair report per conversation from (conv_id, turn, role, text) rows."""
    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized.sort(
        key=lambda row: (str(row[0]), row[1] is not None, row[1] or 0, *row[2:])
    )
    reports = {}
    for conv_id, group in groupby(normalized, lambda row: row[0]):
        _, turns, roles, texts = zip(*group)
        messages, faults = list(zip(roles, texts)), []
        for i, text in enumerate(texts):
            checks = [not text.strip(WHITESPACE), messages[i] in messages[:i]]
            checks += [not text.strip(WHITESPACE).endswith(tuple(".!?")), True]
            faults.append("bdt-"[checks.index(True)])
        cost, audit, repaired = min(enumerate_repairs(list(zip(roles, texts, faults))))
        turn_numbers = set(turns) - {None}
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, "bdt"),
            sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)),
            cost,
            audit,
            sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return reports


def random_turns(rng, conv_id, num_turns):
    roles = ["user", "assistant"] * 3 + [
        "system",
        "system",
        "tool",
        "User",
        "usher",
        "",
        None,
    ]
    texts = ["Yes.", "Why? \n", "and so", "é. ", " \t\x0b", "", None]
    return [
        (
            conv_id,
            rng.choice([2 * turn] * 8 + [None, -3]),
            rng.choice(roles),
            rng.choice([rng.choice(texts), f"Line {turn}!", f"line {turn}"]),
        )
        for turn in range(num_turns)
    ]


def report(turns, **options):
    rows = repair_report(repair_conversations(turns, **options)).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def test_lattice_finds_min_cost_audit_with_lexicographic_tie_break():
    turn_codes = ["s-", "u-", "a-", "?-", "st", "at", "ub"]
    for rows in (
        rows for count in range(4) for rows in product(turn_codes, repeat=count)
    ):
        cost, audit, _ = min(
            enumerate_repairs([(role, "", fault) for role, fault in rows])
        )
        assert EditLattice("".join(rows) + END_MARKER).cheapest() == (cost, audit), rows


@pytest.mark.parametrize("stretch_rows", [1024, 2])
def test_edge_case_conversations_match_brute_force(table, stretch_rows):
    rng = Random(0)
    conv_ids = [None, *range(80)]
    rows = [
        row
        for conv_id in conv_ids
        for row in random_turns(rng, conv_id, rng.randint(1, 4))
    ]
    rows += rows[::4]
    actual = report(table(rows, TURNS_SCHEMA).repartition(5), stretch_rows=stretch_rows)
    assert actual == brute_force_report(rows)


def test_skewed_conversation_is_split_into_bounded_chunks_with_same_result(
    strained_spark, table
):
    rng = Random(1)
    leading_blanks = [(2, turn, "user", "") for turn in range(20)] + [
        (2, 20, "system", "Be kind.")
    ]
    user_only = [(3, turn, "user", f"Try {turn}.") for turn in range(41)]
    rows = (
        random_turns(rng, 0, 600) + random_turns(rng, 1, 5) + leading_blanks + user_only
    )
    turns = table(rows + [(4, 1, "user", "Again?")] * 50, TURNS_SCHEMA)

    repaired = repair_conversations(turns, stretch_rows=7)
    assert repaired.filter("conv_id = 0").count() == 86
    assert {row[0]: row[1:] for row in repair_report(repaired).collect()} == report(
        turns
    )


def test_repaired_turns_match_worked_example(table):
    long_text = "word " * 300_000 + "end."
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "assistant", long_text),
        (7, 4, "user", "And then"),
        (7, 4, "user", "And then"),
        (7, 5, "user", "It ended."),
    ]
    colliding_df = table(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS rows", "2 AS owner", "3 AS stretch"
    )
    (repaired,) = repair_conversations(colliding_df).collect()
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.illegal) == (
        "KIKKDR",
        8,
        2,
        3,
    )
    assert list(map(tuple, repaired.turns)) == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (1, "assistant", long_text),
        (4, "user", "And then"),
        (5, "assistant", "It ended."),
    ]


def test_empty_input_returns_no_rows(table):
    assert report(table([], TURNS_SCHEMA)) == {}
