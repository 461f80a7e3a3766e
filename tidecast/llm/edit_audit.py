"""The cheapest edits that turn a row of chat roles into a valid conversation.

A valid conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. The search reads turns in order and keeps, for each of four states, the best
list of edits so far. These lists share their beginnings: an edit is a node that points to the
edit before it, so that keeping many lists costs no more than keeping one.

Among equally cheap lists the alphabetically least one wins. Nodes know their ancestors 1, 2,
4, ... edits back and a hash of all edits up to them, so that two lists are compared by a
search for their first difference instead of letter by letter. Equal hashes are confirmed on
the edits themselves.
"""

from __future__ import annotations

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# States: nothing kept yet, after the system turn, after a user turn, after an assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state after a turn of role s, u or a, where such a turn may follow.
_AFTER = {
    "s": (_SYSTEM, None, None, None),
    "u": (_USER, _USER, None, _USER),
    "a": (None, None, _ASSISTANT, None),
}
_EXPECTED = ("u", "u", "a", "u")

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edit:
    """The last edit of a list; ``ups[k]`` is the edit ``2 ** k`` places before it."""

    __slots__ = ("depth", "digest", "letter", "ups")

    def __init__(self, letter: str, before: Edit | None):
        self.letter = letter
        self.ups: list[Edit] = []
        self.depth, self.digest = 0, 0
        if before is not None:
            self.depth = before.depth + 1
            self.digest = (before.digest * _BASE + ord(letter)) % _PRIME
            k = 0
            while before is not None:
                self.ups.append(before)
                before = before.ups[k] if k < len(before.ups) else None
                k += 1

    def back(self, steps: int) -> Edit:
        node, k = self, 0
        while steps:
            if steps & 1:
                node = node.ups[k]
            steps, k = steps >> 1, k + 1
        return node

    def text(self) -> str:
        """All edits in order."""
        letters, node = [], self
        while node.ups:
            letters.append(node.letter)
            node = node.ups[0]
        return "".join(reversed(letters))


def _same(a: Edit, b: Edit) -> bool:
    """Whether two lists of equal length hold the same edits."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.ups[0], b.ups[0]
    return True


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the edits up to ``a`` are alphabetically before those up to ``b``."""
    length = min(a.depth, b.depth)
    x, y = a.back(a.depth - length), b.back(b.depth - length)
    if x.digest == y.digest and _same(x, y):
        return a.depth < b.depth
    if x.digest == y.digest:  # a collision
        return a.text() < b.text()
    for k in range(len(x.ups) - 1, -1, -1):
        if k < len(x.ups) and x.ups[k].digest != y.ups[k].digest:
            x, y = x.ups[k], y.ups[k]
    if not _same(x.ups[0], y.ups[0]):
        return a.text() < b.text()
    return x.letter < y.letter


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits for turns with the role initials ``roles`` and as many ``faults``: 'x' for a
    turn that has to go, 't' for a truncated one, anything else for a sound one."""
    best: list[tuple[int, Edit] | None] = [(0, Edit("", None)), None, None, None]

    def offer(states: list, state: int, cost: int, letter: str, before: Edit) -> None:
        held = states[state]
        if held is None or cost <= held[0]:
            node = Edit(letter, before)
            if held is None or cost < held[0] or comes_first(node, held[1]):
                states[state] = (cost, node)

    def insert(states: list) -> None:
        # A user turn first, so that an assistant turn may follow it.
        for state in (_EMPTY, _SYSTEM, _ASSISTANT, _USER):
            if states[state] is not None:
                cost, node = states[state]
                offer(states, _AFTER[_EXPECTED[state]][state], cost + INSERT_COST, INSERT, node)

    insert(best)
    for role, fault in zip(roles, faults, strict=True):
        reached: list[tuple[int, Edit] | None] = [None] * 4
        for state, held in enumerate(best):
            if held is None:
                continue
            cost, node = held
            offer(reached, state, cost + DELETE_COST, DELETE, node)
            if fault != "x":
                cost += TRUNCATED_COST if fault == "t" else 0
                after = _AFTER[role][state] if role in _AFTER else None
                if after is not None:
                    offer(reached, after, cost, KEEP, node)
                offer(reached, _AFTER[_EXPECTED[state]][state], cost + REROLE_COST, REROLE, node)
        insert(reached)
        best = reached
    cost, node = best[_EMPTY]
    paired = best[_ASSISTANT]
    if paired[0] < cost or (paired[0] == cost and comes_first(paired[1], node)):
        cost, node = paired
    return cost, node.text()


def next_role(previous: str | None) -> str:
    """The role that a rewritten or inserted turn takes after a turn of role ``previous``."""
    return "assistant" if previous is not None and previous[:1] == "u" else "user"
