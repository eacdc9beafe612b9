"""Synthetic chat turns and a reference repair implementation that searches all edit scripts."""

import hashlib
import heapq
import random
import re

from civiclake.llm.turn_order import Costs

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SPEAKERS = ("user", "assistant")


def random_turns(seed: int, conv_id: int | None, count: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "", "User", None]
    endings = [".", "!", "? \n", ".", ".", "", " ", ". x"]

    def random_text() -> str | None:
        edge_case = rng.choice([None, "", " \t\r\n", "Again."])
        return (
            edge_case
            if rng.random() < 0.2
            else f"è{rng.randrange(99)}{rng.choice(endings)}"
        )

    turn_numbers = (rng.choice([None, *range(-2, 2 * count)]) for _ in range(count))
    return [(conv_id, turn, rng.choice(roles), random_text()) for turn in turn_numbers]


def find_min_cost_edit_script(
    rows: list[tuple], costs: Costs
) -> tuple[int, str, tuple]:
    """Find the cheapest edit script that yields a valid role sequence, by uniform-cost search.

    Ties are broken by the lexicographic order of the scripts.
    """
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, pos, messages = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "x" for role, _ in messages)
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, messages
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (pos, role_initials) in visited
        ):
            continue
        visited.add((pos, role_initials))
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in SPEAKERS]
        for role, text, defect in rows[pos : pos + 1]:
            edits.append((costs.delete, "D", 1, []))
            if defect not in ("blank", "duplicate"):
                penalty = costs.truncated * (defect == "truncated")
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (costs.rerole + penalty, "R", 1, [(new_role, text)])
                    for new_role in SPEAKERS
                ]
        for edit_cost, opcode, consumed, emitted in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + opcode,
                    pos + consumed,
                    (*messages, *emitted),
                ),
            )


def reference_report(
    conv_id: int | None, turns: list[tuple], costs: Costs = Costs()
) -> tuple:
    normalized = [
        (turn, *(" " if value is None else value for value in fields))
        for _, turn, *fields in turns
    ]
    messages = [
        row[1:] for row in sorted(normalized, key=lambda row: (row[0] is not None, row))
    ]
    defects = [
        (
            "blank"
            if not (stripped := text.strip(" \t\n\v\f\r"))
            else (
                "duplicate"
                if (role, text) in messages[:i]
                else "truncated" if stripped[-1] not in ".!?" else None
            )
        )
        for i, (role, text) in enumerate(messages)
    ]
    cost, script, repaired = find_min_cost_edit_script(
        [(*row, defect) for row, defect in zip(messages, defects)], costs
    )
    turn_numbers = {turn for turn, *_ in normalized if turn is not None}
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in zip(messages, messages[1:])
        ),
        cost,
        script,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
