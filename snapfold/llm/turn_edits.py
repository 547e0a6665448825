"""The cheapest edits that give a conversation a legal order of roles.

Legal is an optional system turn and then pairs of user and assistant, or
nothing at all.  Each turn is kept (K), given the other role (R) or deleted (D),
and turns without text may be inserted (I).  Of equally cheap edits those
count that come first as text.

Costs are worked out from the end: a vector holds the cheapest way on from each
state, the role that came last.  Only the vectors at checkpoints, about as many
as the square root of the turns, are kept; walking forward, the ones between
two checkpoints are worked out again.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf, isqrt

#: What came last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: After each state, the state that a user or assistant turn must lead to.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: A turn as the edits see it: the state its role leads to (START: no such role), and its fault.
Turn = tuple[int, str]
Costs = tuple[float, float, float, float]

#: Cost to finish from each state when no turn follows.
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)


def _kept_state(turn: Turn, state: int) -> int | None:
    """Where keeping ``turn`` leads, if that is legal."""
    role = turn[0]
    return role if role and (role == NEXT[state] or (role == SYSTEM and state == START)) else None


@lru_cache(maxsize=1 << 16)
def costs_before(turn: Turn, after: Costs) -> Costs:
    """The cheapest way on from each state before ``turn``, given that after it."""
    must_go, extra = turn[1] in ("blank", "duplicate"), TRUNCATED * (turn[1] == "truncated")
    costs = []
    for state in range(4):
        options = [DELETE + after[state]]
        if not must_go:
            options.append(REROLE + extra + after[NEXT[state]])
            if (kept := _kept_state(turn, state)) is not None:
                options.append(extra + after[kept])
        costs.append(min(options))
    for _ in range(3):  # turns may be inserted one after another
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in range(4)]
    return tuple(costs)


def _levelled(costs: Costs) -> tuple[Costs, float]:
    """Costs less the smallest one, so that vectors come again, and that one."""
    low = min(costs)
    return tuple(c - low for c in costs), low


def walk(turns: list[Turn], start: int, end: Costs) -> tuple[str, int, float]:
    """The first as text of the cheapest edits of ``turns``, the state they lead to and their cost.

    ``end`` has the cost of going on from each state after the last turn.  The
    cost is infinite if there is no way.
    """
    n, step = len(turns), isqrt(len(turns)) + 1
    checkpoints = {n: _levelled(end)[0]}
    costs, total = _levelled(end)
    for i in range(n - 1, -1, -1):
        costs, low = _levelled(costs_before(turns[i], costs))
        total += low
        if i % step == 0:
            checkpoints[i] = costs
    if costs[start] == inf:
        return "", start, inf
    edits, state = [], start
    for first in range(0, n, step):
        last = min(first + step, n)
        block = [checkpoints[last]]
        for i in range(last - 1, first, -1):
            block.append(_levelled(costs_before(turns[i], block[-1]))[0])
        for i in range(first, last):
            after = block.pop()
            here, turn = costs_before(turns[i], after), turns[i]
            while True:
                if here[state] == DELETE + after[state]:
                    edits.append("D")
                    break
                if here[state] == INSERT + here[NEXT[state]]:
                    edits.append("I")
                    state = NEXT[state]
                    continue
                kept = _kept_state(turn, state)
                keeps = kept is not None and here[state] == TRUNCATED * (turn[1] == "truncated") + after[kept]
                edits.append("K" if keeps else "R")
                state = kept if keeps else NEXT[state]
                break
    return "".join(edits), state, total + costs[start] - end[state]


def ways_through(turns: list[Turn]) -> tuple[list[list[float]], list[list[int]]]:
    """For each state before and after ``turns``: the cost of leading from one to
    the other, and the place of its edits among those from the same start, as text."""
    costs, order = [], []
    ends = [tuple(0 if s == target else inf for s in range(4)) for target in range(4)]
    for start in range(4):
        found = [walk(turns, start, end) for end in ends]
        costs.append([cost for _, _, cost in found])
        ranked = sorted(range(4), key=lambda t: found[t][0])
        order.append([ranked.index(t) for t in range(4)])
    return costs, order


def choose_ways(ways: list[tuple[list[list[float]], list[list[int]]]]) -> list[tuple[int, int]]:
    """The states before and after each part of a conversation on its best way through all."""
    after = [AT_END]
    for costs, _ in reversed(ways):
        after.append(tuple(min(c + a for c, a in zip(row, after[-1], strict=True)) for row in costs))
    chosen, state = [], START
    for i, (costs, order) in enumerate(ways):
        rest = after[len(ways) - 1 - i]
        totals = [c + a for c, a in zip(costs[state], rest, strict=True)]
        best = min((t for t in range(4) if totals[t] == min(totals)), key=order[state].__getitem__)
        chosen.append((state, best))
        state = best
    return chosen
