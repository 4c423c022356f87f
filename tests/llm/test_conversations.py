"""Repair of small made-up conversations against a search over all edits."""

import hashlib
import random
import re
from itertools import groupby

from corrgraph.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place string"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows, faults):
    """The cheapest edits by trying all of them, with up to two inserted turns at each place."""
    best = None

    def go(i, cost, edits, out):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows):
            for n in range(3):
                for roles in {0: [[]], 1: [["user"], ["assistant"]], 2: [["user", "assistant"]]}[n]:
                    done = out + [(r, "") for r in roles]
                    if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in done)):
                        found = (cost + 5 * n, edits + "I" * n, done)
                        best = min(best, found) if best else found
            return
        _, role, text = rows[i]
        go(i + 1, cost + 2, edits + "D", out)
        if faults[i] not in ("blank", "duplicate"):
            more = cost + 5 * (faults[i] == "truncated")
            for inserted in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
                spent, now, so_far = more + 5 * len(inserted), edits + "I" * len(inserted), out + [(r, "") for r in inserted]
                for e, c, r in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    grown = so_far + [(r, text)]
                    if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "?" for r, _ in grown)):
                        go(i + 1, spent + c, now + e, grown)

    go(0, 0, "", [])
    return best


def made_up(seed, n):
    rng = random.Random(seed)
    for conv in range(n):
        for i in range(rng.randint(1, 6)):
            turn = rng.choice([i, i, i + 2, None])
            yield conv, turn, rng.choice(["user", "assistant", "assistant", "system", "tool", None]), rng.choice(["Yes.", "no", "é!", " \n", None, "ok ? ", f"so {i}."]), "f", "p"


def test_repair_equals_trying_all_edits(spark):
    rows = list(made_up(4, 150))
    table = spark.createDataFrame(rows, SCHEMA)
    reports = {r.conv_id: r for r in cv.repair_reports(table).collect()}
    turns = {}
    for r in cv.repair_turns(table).collect():
        turns.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    for conv, group in groupby(rows, key=lambda r: r[0]):
        mine = sorted((t is not None, t or 0, r or "", x or "") for _, t, r, x, *_ in group)
        mine = [(t if known else None, r, x) for known, t, r, x in mine]
        faults = faults_of(mine)
        cost, audit, done = cheapest(mine, faults)
        got = reports[conv]
        assert (got.cost, got.audit) == (cost, audit), mine
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))
        numbers = {t for t, *_ in mine if t is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in done).encode()).hexdigest()
        assert [t[1:] for t in sorted(turns.get(conv, []))] == done


def test_turns_on_disk_are_repaired_alike(monkeypatch):
    def repaired():
        rng, found = random.Random(5), cv.Conversation()
        for i in range(500):
            found.add(i, rng.choice(["user", "assistant", "system"]), f"made-up turn {i}", rng.choice(["", "", "blank", "truncated"]))
        return list(found.repaired()), found.cost

    in_memory = repaired()
    monkeypatch.setattr(cv, "HELD_BYTES", 1000)
    monkeypatch.setattr(cv, "HELD_TURNS", 7)
    assert repaired() == in_memory and len(in_memory[0]) >= 500


def test_long_and_odd_conversations(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"made-up turn {i}.") for i in range(25_000)]
    rows += [(None, None, None, None), (None, 3, "user", "Hi."), (2, 1, "assistant", "Hi.")]
    got = {r.conv_id: r for r in cv.repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].cost, got[1].audit) == (0, "K" * 25_000)
    assert (got[None].audit, got[None].blank, got[2].audit, got[2].cost) == ("DD", 1, "D", 2)
    assert cv.repair_reports(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
