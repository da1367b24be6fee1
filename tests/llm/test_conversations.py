"""Repair of conversations against trying out every edit. All turns are made up for the tests."""

import random
import re
from functools import cache
from hashlib import sha256

from civicmart.llm.conversations import Repair, repair_conversations, summarise_repairs

SOUND = re.compile("(s?(ua)+)?")


def every_repair(turns):
    """Cost, edits and lines of each way to make the turns sound, with at most one empty turn before each and at the end."""

    def ways(i, said, cost, edits, lines):
        for put_in in ((), ("user",), ("assistant",)):
            now = said + "".join(x[0] for x in put_in)
            price, letters, text = cost + 5 * len(put_in), edits + "I" * len(put_in), lines + [f"{x}:" for x in put_in]
            if i == len(turns):
                if SOUND.fullmatch(now):
                    yield price, letters, text
                continue
            role, said_text, fault = turns[i]
            yield from ways(i + 1, now, price + 2, letters + "D", text)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                yield from ways(i + 1, now + ((role or "")[:1] or "?"), price + more, letters + "K", text + [f"{role}:{said_text}"])
                for other in ("user", "assistant"):
                    yield from ways(i + 1, now + other[0], price + more + 1, letters + "R", text + [f"{other}:{said_text}"])

    return ways(0, "", 0, "", [])


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        kind = "blank" if not said.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else None
        found.append((role, text, kind or (None if said[-1] in ".!?" else "truncated")))
        seen.add((role, text))
    return found


def test_repairs_are_the_cheapest(spark):
    dice, rows = random.Random(3), []
    for conv in range(250):
        for turn in range(dice.randint(1, 4)):
            number = None if dice.random() < 0.1 else 2 * turn
            role = dice.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            rows.append((conv, number, role, dice.choice(["One.", "Two?", "Three! \n", "open", " \t", None, f"{turn}."]), "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(3)
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(turns)).collect()}
    assert len(found) == 250
    for conv, r in found.items():
        held = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        known = faults([(x[2], x[3]) for x in held])
        cost, edits, lines = min(every_repair(known), key=lambda x: x[:2])
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, sha256("\n".join(lines).encode()).hexdigest())
        assert [r.blank, r.duplicate, r.truncated] == [sum(x[2] == y for x in known) for y in ("blank", "duplicate", "truncated")]
        numbers = {x[1] for x in held} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(x[2] or "")[:1] for x in held]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_open_turns_stay_few_and_ties_are_settled_over_all_of_them():
    @cache
    def best(turns, said):
        """The cheapest edits from a state on, compared as whole strings; only for turns without faults."""
        if not turns:
            return (0, "") if said in ("", "a") else (99, "")
        rest, found = turns[1:], [(2 + best(turns[1:], said)[0], "D" + best(turns[1:], said)[1])]
        for price, edit, role in ((0, "K", turns[0]), (1, "R", "u"), (1, "R", "a")):
            if role == "u" and said != "u" or role == "a" and said == "u":
                found.append((price + best(rest, role)[0], edit + best(rest, role)[1]))
        return min(found)

    for turns in ("ua" * 200, "uua" * 60, "au" * 150 + "a", "u" * 200, "a" * 101):
        repair, most, edits = Repair(), 0, ""
        for i, role in enumerate(turns):
            edits += "".join(x for _, x in repair.add(i, role, None))
            most = max(most, len(repair.levels))
        edits += "".join(x for _, x in repair.end())
        assert edits == best(turns, "")[1]
        # Where turns of one role follow one another, which one goes can depend on how many are still to come.
        assert most < 20 or "uu" in turns or "aa" in turns, (turns[:6], most)


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = summarise_repairs(repair_conversations(turns)).first()
    assert (whole.cost, whole.audit) == (0, "K" * 20_000)
    assert repair_conversations(turns.limit(0)).count() == 0 == summarise_repairs(repair_conversations(turns.limit(0))).count()
