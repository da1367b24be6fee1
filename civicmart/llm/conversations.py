"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an assistant's turn. Turns
can stay, change their role or go, and empty turns can be put in; each edit has a cost. The cheapest edits are those of
the shortest path through the states that a conversation can be in, found turn by turn (Viterbi's method).

How each state was reached is a tree of edits with reference counts. Edits that no state depends on any more are
dropped, and as soon as all states descend from the same edit it is final and leaves the tree. So a conversation needs
memory for its undecided turns alone, however long it is. Of equally cheap paths the one whose edits come first in the
alphabet wins; the states keep the order of their whole undecided edits for that.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.session import shuffle_partitions

#: What has been said: nothing, a system turn, a user's turn last, an assistant's turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: States in which a conversation may end.
COMPLETE = (NOTHING, ASSISTANT)
RE_ROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: From any state two empty turns, and a system turn deleted, lead to where any other could go: one that costs more than
#: that beyond the best can never win, and is given up.
HOPELESS = 2 * INSERT + DELETE
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
_WHITE = r"[\x20\x09-\x0D]"


def first_fault(text: Column, copy: Column) -> Column:
    """``blank``, ``duplicate`` or ``truncated``, whichever a turn is first; null for a sound one."""
    end = F.regexp_extract(text, rf"([^\x20\x09-\x0D]){_WHITE}*\z", 1)
    return F.when(end == "", "blank").when(copy, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def _after(state: int, initial: str) -> int | None:
    """The state after a turn of a role, if it may come there."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    if initial == "u":
        return None if state == USER else USER
    return ASSISTANT if initial == "a" and state == USER else None


def _insertions(state: int) -> list[tuple[int, int, str]]:
    """States that up to two empty turns lead to, with their cost and edits."""
    found = [(state, 0, "")]
    for _ in range(2):
        state = ASSISTANT if state == USER else USER
        found.append((state, found[-1][1] + INSERT, found[-1][2] + "I"))
    return found


@lru_cache(maxsize=100_000)
def step(states: tuple[tuple[int, int], ...], initial: str, fault: str | None) -> tuple[tuple[int, int, int, str], ...]:
    """One turn further: for each state that can be reached, its cost, the state it comes from and the edits between.

    ``states`` are pairs of state and cost, sorted by the edits that led there; so is what is returned. Every way ends
    with an edit of this turn, so no state's edits are the beginning of another's and their order holds for good.
    """
    best: dict[int, tuple[int, int, str, int]] = {}
    for order, (state, cost) in enumerate(states):
        for at, more, edits in _insertions(state):
            ways = [(at, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = UNFINISHED if fault == "truncated" else 0
                ways += [(_after(at, initial), extra, "K")]
                ways += [(_after(at, x), extra + RE_ROLE, "R") for x in "ua"]
            for to, price, edit in ways:
                if to is not None:
                    best[to] = min(best.get(to, (1 << 60,)), (cost + more + price, order, edits + edit, state))
    least = min(x[0] for x in best.values())
    ranked = sorted(best.items(), key=lambda x: x[1][1:3])
    return tuple((to, cost - least, state, edits) for to, (cost, _, edits, state) in ranked if cost - least <= HOPELESS)


def _ending(states: tuple[tuple[int, int], ...]) -> tuple[int, str]:
    """The state of the cheapest complete conversation, and the empty turns that complete it."""
    found = []
    for order, (state, cost) in enumerate(states):
        found += [(cost + more, order, edits, state) for at, more, edits in _insertions(state) if at in COMPLETE]
    _, _, edits, state = min(found)
    return state, edits


class Repair:
    """The edits of one conversation, given turn by turn."""

    def __init__(self):
        self.states: tuple[tuple[int, int], ...] = ((NOTHING, 0),)
        # A node of the tree: its parent, how many nodes or states come from it, its edits. One list for each open turn.
        self.tips: dict[int, list] = {NOTHING: [None, 1, ""]}
        self.levels: deque[tuple[object, list[list]]] = deque()

    def add(self, turn: object, initial: str, fault: str | None) -> Iterator[tuple[object, str]]:
        """Take the next turn in; gives the turns whose edits are final now, with these."""
        after = step(self.states, initial, fault)
        tips = {}
        for to, _, state, edits in after:
            self.tips[state][1] += 1
            tips[to] = [self.tips[state], 1, edits]
        self.levels.append((turn, list(tips.values())))
        before, self.tips = self.tips, tips
        self.states = tuple((to, cost) for to, cost, _, _ in after)
        self._release(before.values())
        return self._final()

    def end(self) -> Iterator[tuple[object, str]]:
        """The turns that are left with their edits; empty turns at the end come with no turn."""
        state, edits = _ending(self.states)
        self._release(tip for to, tip in self.tips.items() if to != state)
        yield from self._final()
        if edits:
            yield None, edits

    def _release(self, nodes) -> None:
        for node in nodes:
            node[1] -= 1
            while not node[1] and node[0]:
                node = node[0]
                node[1] -= 1

    def _final(self) -> Iterator[tuple[object, str]]:
        while self.levels:
            turn, nodes = self.levels[0]
            alive = [x for x in nodes if x[1]]
            if len(alive) > 1:
                return
            self.levels.popleft()
            alive[0][0] = None
            yield turn, alive[0][2]


_REPAIRED = "conv_id {}, turn long, role string, text string, fault string, edit string, new_role string"
_NAMES = [x.split(" ")[0] for x in _REPAIRED.split(", ")]


def _repaired(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        repair, conv, said = None, None, NOTHING

        def settle(final: Iterator[tuple[object, str]]) -> None:
            nonlocal said
            for turn, edits in final:
                for edit in edits:
                    row = (conv, None, None, "", None) if edit == "I" else turn
                    initial = (row[2] or "")[:1] if edit == "K" else "a" if said == USER else "u"
                    if edit != "D":
                        said = _after(said, initial)
                    role = row[2] if edit == "K" else None if edit == "D" else _ROLES[initial]
                    rows.append((*row, edit, role))

        for batch in batches:
            for turn in zip(*(batch[x].to_pylist() for x in _NAMES[:5])):
                if repair is None or turn[0] != conv:
                    if repair:
                        settle(repair.end())
                    repair, conv, said = Repair(), turn[0], NOTHING
                settle(repair.add(turn, (turn[2] or "")[:1], turn[4]))
                if len(rows) >= 5_000:
                    yield pa.record_batch([pa.array(x, y.type) for x, y in zip(zip(*rows), schema)], schema=schema)
                    rows.clear()
        if repair:
            settle(repair.end())
        if rows:
            yield pa.record_batch([pa.array(x, y.type) for x, y in zip(zip(*rows), schema)], schema=schema)

    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns with what is to be done to them, each conversation's together and in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns without a number
    come first, and of turns with the same number the one with the lesser role, then text. Added columns: ``fault``
    (blank, duplicate of an earlier turn's role and text, truncated: not ended by ``.``, ``!`` or ``?``), ``edit``
    (``K`` keep, ``R`` other role, ``D`` delete, ``I`` an empty turn put in) and ``new_role``, null for deleted turns.
    Blank and duplicate turns are always deleted. A null text is blank; a null role or one that does not begin with s,
    u or a cannot stay. Rows without conv_id count as one conversation. An empty table gives an empty one.
    """
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    seen = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    seen = seen.withColumn("_seen", F.row_number().over(copies))
    seen = seen.withColumn("fault", first_fault(F.coalesce("text", F.lit("")), F.col("_seen") > 1))
    ordered = seen.repartition(shuffle_partitions(turns.sparkSession), "conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "_seen"
    )
    kinds = _REPAIRED.format(turns.schema["conv_id"].dataType.simpleString())
    conv = pa.int64() if turns.schema["conv_id"].dataType.typeName() == "long" else pa.string()
    schema = pa.schema([(x, conv if x == "conv_id" else pa.int64() if x == "turn" else pa.string()) for x in _NAMES])
    return ordered.select(_NAMES[:5]).mapInArrow(_repaired(schema), kinds)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summarised(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, found = None, None
        done: list[tuple] = []

        def close() -> None:
            if found:
                done.append((conv, *(found[x] for x in _COUNTS), "".join(found["edits"]), found["digest"].hexdigest()))

        for batch in batches:
            for conv_id, turn, role, text, fault, edit, new_role in zip(*(x.to_pylist() for x in batch.columns)):
                if found is None or conv_id != conv:
                    close()
                    conv, found = conv_id, dict.fromkeys(_COUNTS, 0) | {"edits": [], "digest": sha256(), "turn": None}
                    found |= {"initial": None, "first": True}
                found["edits"].append(edit)
                found["cost"] += {"K": 0, "R": RE_ROLE, "D": DELETE, "I": INSERT}[edit]
                if edit != "I":
                    if turn is not None:
                        found["gaps"] += max(0, turn - found["turn"] - 1) if found["turn"] is not None else 0
                        found["turn"] = turn
                    initial = (role or "")[:1]
                    if found["initial"] is not None:
                        found["illegal"] += found["initial"] + initial not in ("su", "ua", "au")
                    found["initial"] = initial
                    if fault:
                        found[fault] += 1
                        found["cost"] += UNFINISHED * (fault == "truncated" and edit != "D")
                if new_role is not None:
                    line = f"{new_role}:{text}" if found["first"] else f"\n{new_role}:{text}"
                    found["digest"].update(line.encode())
                    found["first"] = False
            if len(done) >= 1_000:
                yield pa.record_batch([pa.array(x, y.type) for x, y in zip(zip(*done), schema)], schema=schema)
                done.clear()
        close()
        if done:
            yield pa.record_batch([pa.array(x, y.type) for x, y in zip(zip(*done), schema)], schema=schema)

    return run


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, cost, edits and the digest of what it says now.

    ``gaps`` counts the numbers missing between its turns, ``illegal`` the neighbours whose roles do not follow one
    another, ``audit`` has the edits in order, and ``repaired_sha256`` is the digest of its ``role:text`` lines. It reads
    ``repaired`` in the order it comes in, so nothing may be done to that in between.
    """
    kind = repaired.schema["conv_id"].dataType
    counts = ", ".join(f"{x} long" for x in _COUNTS)
    schema = pa.schema([
        ("conv_id", pa.int64() if kind.typeName() == "long" else pa.string()),
        *((x, pa.int64()) for x in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string()),
    ])
    return repaired.mapInArrow(
        _summarised(schema), f"conv_id {kind.simpleString()}, {counts}, audit string, repaired_sha256 string"
    )
