"""Find the minimum-cost edits that fix a conversation's role order, as a shortest-path problem.

A conversation is valid if it is empty, or has an optional system turn followed by user/assistant
pairs. The graph has one layer of states per row, and each edge is labelled with the edits that
consume that row, such as "IK" for inserting a turn and then keeping the row. The concatenated
labels of a path form its audit string.

Each edge weight is packed into a single integer. The high digits hold the cost. Below them, each
layer has two octal digits that encode the edge's label, right-padded with zeros. Weights are summed
along a path, so the minimum weight identifies the cheapest path, with ties broken alphabetically
by audit string. The low digits encode that string, so no back pointers are needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

_EDIT_TO_DIGIT = str.maketrans("DIKR", "1234")
_LAYER_BITS = 6

# Maps each state to (expected role, next state).
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


@dataclass(frozen=True)
class Costs:
    """Edit costs and the penalty for retaining a `truncated` row. Keeping other rows is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )


class Edit(NamedTuple):
    """An edit (K: keep, R: rerole, D: delete, I: insert) and the role it assigns, if any."""

    letter: str
    role: str | None
    cost: int


class Edge(NamedTuple):
    """A state transition. Cost ties between edges from the same state go to the lower `code`."""

    source: int
    target: int
    cost: int
    code: int
    edits: tuple[Edit, ...] = ()


Layer = Sequence[Edge]


def _make_edge(source: int, target: int, *edits: Edit) -> Edge:
    digits = (
        "".join(edit.letter for edit in edits).translate(_EDIT_TO_DIGIT).ljust(2, "0")
    )
    return Edge(source, target, sum(edit.cost for edit in edits), int(digits, 8), edits)


def build_row_layer(role_initial: str, defect: str | None, costs: Costs) -> Layer:
    """Build the candidate edges for a row with the given role initial and defect.

    Two insertions before a row, or one before a deleted row, are never preferred and are omitted.
    """
    penalty = costs.truncated if defect == "truncated" else 0

    def retain_transitions(state: int) -> Iterator[tuple[int, Edit]]:
        if defect in ("blank", "duplicate"):
            return
        role, next_state = _EXPECTED_TRANSITIONS[state]
        if role_initial == role[0]:
            yield next_state, Edit("K", None, penalty)
        else:
            yield next_state, Edit("R", role, costs.rerole + penalty)
        if (state, role_initial) == (START, "s"):
            yield AFTER_SYSTEM, Edit("K", None, penalty)

    edges = []
    for state, (role, next_state) in _EXPECTED_TRANSITIONS.items():
        insertion = Edit("I", role, costs.insert)
        edges.append(_make_edge(state, state, Edit("D", None, costs.delete)))
        edges += [
            _make_edge(state, target, edit)
            for target, edit in retain_transitions(state)
        ]
        edges += [
            _make_edge(state, target, insertion, edit)
            for target, edit in retain_transitions(next_state)
        ]
    return edges


def build_final_layer(costs: Costs) -> Layer:
    """Build the edges to END, with the insertions needed to complete the conversation."""
    insert_user, insert_assistant = (
        Edit("I", role, costs.insert) for role in ("user", "assistant")
    )
    return [
        _make_edge(START, END),
        _make_edge(AFTER_SYSTEM, END, insert_user, insert_assistant),
        _make_edge(AFTER_USER, END, insert_assistant),
        _make_edge(AFTER_ASSISTANT, END),
    ]


def shortest_path_weights(layers: Sequence[Layer], start: int) -> dict[int, int]:
    """Return the minimum path weight from `start` to each reachable state in the last layer."""
    weights = {start: 0}
    cost_shift = _LAYER_BITS * len(layers)
    for depth, layer in enumerate(layers, 1):
        next_weights = {}
        code_shift = cost_shift - _LAYER_BITS * depth
        for source, target, cost, code, _ in layer:
            if source in weights:
                weight = weights[source] + (cost << cost_shift) + (code << code_shift)
                next_weights[target] = min(weight, next_weights.get(target, weight))
        weights = next_weights
    return weights


def shortest_path(
    layers: Sequence[Layer], start: int = START, goal: int = END
) -> list[Edge]:
    """Return the shortest path as one edge per layer, decoded from its packed weight."""
    width = 2 * len(layers)
    digits = f"{shortest_path_weights(layers, start)[goal]:0{width}o}"[-width:]
    path, state = [], start
    for offset, layer in zip(range(0, width, 2), layers):
        code = int(digits[offset : offset + 2], 8)
        path.append(
            next(edge for edge in layer if edge.source == state and edge.code == code)
        )
        state = path[-1].target
    return path


def compose_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse layers into one, with an edge for the shortest path between each pair of states.

    For a given start state, no audit string over these rows is a prefix of another. Later layers
    therefore cannot change their sort order, so `code` only needs to store the string's rank.
    """
    edges = []
    for start in _EXPECTED_TRANSITIONS:
        end_weights = shortest_path_weights(layers, start).items()
        unpacked = {
            end: divmod(weight, 1 << _LAYER_BITS * len(layers))
            for end, weight in end_weights
        }
        ranked_ends = sorted(unpacked, key=lambda end: unpacked[end][1])
        edges += [
            Edge(start, end, unpacked[end][0], rank)
            for rank, end in enumerate(ranked_ends)
        ]
    return edges
