import hashlib
import random
import re

from quarry.llm import conversations
from quarry.llm.conversations import Audits, Repair, repair_conversations

# Turns made up for the tests.
TEXTS = ["Hi.", "Hi.", "how are you", "fine!  ", " \t\n", "", "é?", None]
ROLES = ["user", "assistant", "system", "user", "assistant", None, "", "tool"]


def plain_repair(turns):
    """All edit scripts of a short conversation, tried one by one."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    found = []

    def go(k, cost, audit, roles, lines, inserted):
        if not re.match(r"^(s?(ua)*u?|s)$", roles):
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit, "\n".join(lines)))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(k, cost + 3, audit + "I", roles + role[0], lines + [role + ":"], inserted + 1)
        if k < len(turns):
            _, role, text = turns[k]
            go(k + 1, cost + 4, audit + "D", roles, lines, 0)
            if faults[k] not in ("blank", "duplicate"):
                more = 3 * (faults[k] == "truncated")
                go(k + 1, cost + more, audit + "K", roles + (role[:1] or "-"), lines + [f"{role}:{text}"], 0)
                for new in ("user", "assistant"):
                    go(k + 1, cost + more + 3, audit + "R", roles + new[0], lines + [f"{new}:{text}"], 0)

    go(0, 0, "", "", [], 0)
    cost, audit, lines = min(found)
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def test_repairs_match_all_edit_scripts(spark):
    draw = random.Random(1)
    rows = [(c, draw.choice([None, 1, 2, 3, 5, 9]), draw.choice(ROLES), draw.choice(TEXTS), "x") for c in range(120) for _ in range(draw.randint(1, 5))]
    rows += [(None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Yo.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    expected = spark.createDataFrame([(c,) for c in [*range(125), 3]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_conversations(turns.repartition(5), expected).collect()}
    whole = lambda c: " " if c is None else c
    for c in [None, *range(125)]:
        own = [(t, whole(r), whole(x)) for i, t, r, x, _ in rows if i == c]
        assert got.pop(c) == plain_repair(sorted(own, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])))
    assert not got
    assert repair_conversations(turns.limit(0)).count() == 0


def test_edits_of_a_long_conversation_are_written_down_early(monkeypatch):
    draw = random.Random(2)
    turns = [(k, draw.choice(ROLES[:5]), draw.choice(["a", "b."]) + str(k) + draw.choice([".", ""])) for k in range(3000)]

    def repaired():
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        return repair.result(), repair
    whole, _ = repaired()
    monkeypatch.setattr(conversations.Repair, "MOST_NODES", 100)
    parts, repair = repaired()
    assert parts == whole and len(repair.audits.letter) < 400 and len(whole["audit"]) >= 3000


def test_audits_compare_like_strings(monkeypatch):
    draw = random.Random(3)
    for modulus in (Audits.MODULUS, 5):  # many collisions
        monkeypatch.setattr(Audits, "MODULUS", modulus)
        audits, texts = Audits(), [""]
        for _ in range(400):
            origin = draw.randrange(max(0, len(texts) - 30), len(texts))
            texts.append(texts[origin] + draw.choice("DIKR"))
            audits.add(origin, texts[-1][-1])
        for _ in range(3000):
            a, b = draw.randrange(401), draw.randrange(401)
            if texts[a] != texts[b]:
                assert audits.before(a, b) == (texts[a] < texts[b])
