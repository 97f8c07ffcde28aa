"""Repair of conversations by the cheapest edits that restore the order of roles.

A conversation should open with at most one system turn, followed by pairs of
a user's and an assistant's turn. A dynamic program over the turns keeps, for
each role that the repaired conversation may have reached, the cheapest edits
and among equally cheap ones the alphabetically first. Edits so far are linked
nodes that share their beginnings; two of them are compared by hashes of their
beginnings at ancestors 1, 2, 4, ... steps back, so that ties cost little
however long a conversation is. Turns are read once, in order.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: A candidate this much dearer than the cheapest never wins: two insertions and a deletion lead from there to wherever it may go.
HOPELESS = 2 * INSERT + DELETE
_SPACES = " \t\n\v\f\r"
_LEGAL = {"su", "ua", "au"}
#: What a repaired conversation ends on so far: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow each of them by its initial.
_NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}


class Audits:
    """Strings of edit initials as nodes that share their beginnings; node 0 is the empty string."""

    BASE, MODULUS = 0x2545F4914F6CDD1D, (1 << 61) - 1

    def __init__(self) -> None:
        self.letter, self.depth, self.hash = [""], [0], [0]
        self.up: list[list[int]] = [[0]]  # ancestors 1, 2, 4, ... steps back; absent ones are node 0

    def add(self, node: int, letter: str) -> int:
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * self.BASE + ord(letter)) % self.MODULUS)
        ancestors, k = [node], 0
        while ancestors[k] and k < len(self.up[ancestors[k]]) and self.up[ancestors[k]][k]:
            ancestors.append(self.up[ancestors[k]][k])
            k += 1
        self.up.append(ancestors)
        return len(self.letter) - 1

    def back(self, node: int, steps: int) -> int:
        """The ancestor ``steps`` nodes back."""
        while steps:
            k = min(steps.bit_length(), len(self.up[node])) - 1
            node, steps = self.up[node][k], steps - (1 << k)
        return node

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def before(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b``, found by a search for their longest common beginning."""
        least = min(self.depth[a], self.depth[b])
        x, y = self.back(a, self.depth[a] - least), self.back(b, self.depth[b] - least)
        if self.hash[x] == self.hash[y]:
            return self.depth[a] < self.depth[b] if self._same(x, y) else self.text(a) < self.text(b)
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if not self._same(self.up[x][0], self.up[y][0]):
            return self.text(a) < self.text(b)
        return self.letter[x] < self.letter[y]

    def _same(self, x: int, y: int) -> bool:
        """Whether two strings of equal hash are equal; they mostly meet in a shared node at once."""
        while x != y:
            if self.letter[x] != self.letter[y]:
                return False
            x, y = self.up[x][0], self.up[y][0]
        return True


class Repair:
    """One conversation, read turn by turn in order."""

    #: Nodes after which the edits that all candidates share are written down and forgotten.
    MOST_NODES = 1 << 16

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.turn = self.initial = None
        self.seen: set[bytes] = set()
        self.audits, self.shared, self.limit = Audits(), [], self.MOST_NODES
        self.best = {NOTHING: (0, 0, None)}  # cost, edits, and hash of the repaired turns
        self._insert(self.best)

    def _offer(self, best: dict, end: int, cost: int, origin: tuple, letter: str, line: str | None) -> None:
        """Reach ``end`` from the candidate ``origin`` by one more edit, if that is cheaper or as cheap and comes first."""
        held = best.get(end)
        if held is not None and held[0] < cost:
            return
        node = self.audits.add(origin[1], letter)
        if held is not None and held[0] == cost and not self.audits.before(node, held[1]):
            return
        lines = origin[2]
        if line is not None:
            line = line.encode("utf-8", "surrogatepass")
            if lines is None:
                lines = hashlib.sha256(line)
            else:
                lines = lines.copy()
                lines.update(b"\n" + line)
        best[end] = (cost, node, lines)

    def _insert(self, best: dict) -> None:
        for end, role, origins in ((USER, "user", (NOTHING, SYSTEM, ASSISTANT)), (ASSISTANT, "assistant", (USER,))):
            for origin in origins:
                if origin in best:
                    self._offer(best, end, best[origin][0] + INSERT, best[origin], "I", role + ":")

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.counts["gaps"] += 0 if self.turn is None else max(0, turn - self.turn - 1)
            self.turn = turn
        initial = role[:1]
        self.counts["illegal"] += self.initial is not None and self.initial + initial not in _LEGAL
        self.initial = initial
        solid = text.rstrip(_SPACES)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not solid else "duplicate" if key in self.seen else "truncated" if solid[-1] not in ".!?" else None
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        extra = TRUNCATED if fault == "truncated" else 0
        best: dict = {}
        for end, origin in self.best.items():
            self._offer(best, end, origin[0] + DELETE, origin, "D", None)
            if fault in ("blank", "duplicate"):
                continue
            kept = _NEXT.get((end, initial))
            if kept is not None:
                self._offer(best, kept, origin[0] + extra, origin, "K", f"{role}:{text}")
            new, name = (ASSISTANT, "assistant") if end == USER else (USER, "user")
            if new != kept:
                self._offer(best, new, origin[0] + REROLE + extra, origin, "R", f"{name}:{text}")
        self._insert(best)
        least = min(cost for cost, _, _ in best.values())
        self.best = {end: held for end, held in best.items() if held[0] <= least + HOPELESS}
        if len(self.audits.letter) > self.limit:
            self._settle()

    def _settle(self) -> None:
        """Start new nodes behind the edits that all candidates have in common."""
        texts = {end: self.audits.text(node) for end, (_, node, _) in self.best.items()}
        common = os.path.commonprefix(list(texts.values()))
        self.shared.append(common)
        self.audits = Audits()
        for end, text in texts.items():
            node = 0
            for letter in text[len(common):]:
                node = self.audits.add(node, letter)
            self.best[end] = (self.best[end][0], node, self.best[end][2])
        self.limit = max(self.MOST_NODES, 2 * len(self.audits.letter))

    def result(self) -> dict:
        complete = [self.best[end] for end in (NOTHING, ASSISTANT) if end in self.best]
        cost, node, lines = complete[0]
        for other in complete[1:]:
            if other[0] < cost or other[0] == cost and self.audits.before(other[1], node):
                cost, node, lines = other
        return self.counts | {"cost": cost, "audit": "".join(self.shared) + self.audits.text(node), "repaired_sha256": (lines or hashlib.sha256()).hexdigest()}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; turns come in order, and a conversation may run over several batches."""
    current, open_, done, schema = None, None, [], None
    for batch in batches:
        schema = pa.schema([batch.schema.field(0)] + [pa.field(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in RESULT.split(", ")])
        for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if open_ is None or conv_id != current:
                if open_ is not None:
                    done.append({"conv_id": current} | open_.result())
                current, open_ = conv_id, Repair()
            if role is not None:
                open_.add(turn, role, text)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if open_ is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": current} | open_.result()], schema)


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None, conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of every conversation and its cheapest repair, one row each.

    Turns are taken in the order of their number (NULL first; ties by role and
    text). A turn is ``blank`` without a character other than white space,
    else ``duplicate`` if its role and text came before, else ``truncated``
    if its last such character is none of ``.!?``. ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles may not follow each other.

    Edits: K keeps a turn, R makes it the user's or the assistant's (3), D
    deletes it (4; blank and duplicate turns must go), I inserts an empty user's
    or assistant's turn (3); a truncated turn that stays costs 3 more.
    ``audit`` holds the initials of the cheapest edits in order, of several the
    alphabetically first, and ``repaired_sha256`` hashes the repaired turns
    as lines of ``role:text``.

    NULL roles and texts count as one space, an empty or unknown role fits
    nowhere, and turns with a NULL id form one conversation. Ids in ``expected``
    are reported even without turns, with zeros, an empty audit and the hash of
    the empty string. A conversation's turns pass through one task in order,
    because its hash covers them all; that task holds 16 bytes per turn and the
    open edits, not the texts. Other columns are not read.
    """
    whole = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), whole(role).alias("role"), whole(text).alias("text"))
    if expected is not None:
        none = F.lit(None)
        rows = rows.unionAll(expected.select(F.col(conv_id).alias("conv_id")).distinct().select("conv_id", none.cast("long"), none.cast("string"), none.cast("string")))
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {RESULT}"
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair, schema)
