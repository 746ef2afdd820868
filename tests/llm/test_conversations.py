import hashlib
import itertools
import random
from collections import defaultdict

from eventide.llm import conversations as c

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
VALID = {("s" if s else "") + "ua" * n for s in (0, 1) for n in range(1, 9)} | {""}


def brute_force(symbols, extra=6):
    """Cheapest edits by trying all strings of edits: cost, edits, roles written."""
    best = None
    for inserts in range(extra + 1):
        for places in itertools.combinations_with_replacement(range(len(symbols) + 1), inserts):
            for ops in itertools.product(*("D" if s == "-" else "DKR" for s in symbols)):
                cost = 5 * inserts + sum(COSTS[o] + (5 if o != "D" and s in c.CUT else 0) for o, s in zip(ops, symbols))
                if best and cost > best[0]:
                    continue
                audit, roles = "", ""
                for i in range(len(symbols) + 1):
                    k = places.count(i)
                    audit, roles = audit + "I" * k, roles + "?" * k
                    if i < len(symbols):
                        audit += ops[i]
                        roles += {"D": "", "K": symbols[i].lower(), "R": "?"}[ops[i]]
                fits = any(len(v) == len(roles) and all(r == x or (r == "?" and x != "s") for r, x in zip(roles, v)) for v in VALID)
                if fits and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


def test_edits_equal_brute_force():
    rng = random.Random(2)
    rules = ["ua", "--", "uu", chr(c.FIRST_RULE) * 2, "a" + chr(c.FIRST_RULE + 2)]
    repair = c.Repair(c.matrices(rules), rules)
    for n in range(6):
        for _ in range(60 if n else 1):
            symbols = "".join(rng.choice("ssuuuaaaoSUA-") for _ in range(n))
            cut = rng.randrange(n + 1)
            repair.begin()
            repair.add(symbols[:cut])
            repair.add(symbols[cut:])
            assert repair.end() == brute_force(symbols, 3), symbols


def plainly(rows):
    """Report and repaired turns of one conversation's (turn, role, text), found row by row without a grammar."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, symbols, faults = set(), "", defaultdict(int)
    for _, role, text in rows:
        said = text.rstrip(c.WHITE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        kind = role[:1] if role[:1] and role[:1] in "sua" else "o"
        symbols += "-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind
    repair = c.Repair(c.matrices([]), [])
    repair.add(symbols)
    cost, audit = repair.end()
    turns = {t for t, _, _ in rows if t is not None}
    out, at = [], 0
    for edit in audit:
        after = out[-1][0][:1] if out else "s"
        other = "assistant" if after == "u" else "user"
        if edit != "D":
            out.append((rows[at][1] if edit == "K" else other, "" if edit == "I" else rows[at][2]))
        at += edit != "I"
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit), out


def test_conversations_equal_a_plain_repair(spark, monkeypatch):
    # Made-up turns with every fault, for the test only.
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Hello.", f"Reply {turn}!", "no end", "", " \n", None, "Ä? \t", f"Line {rng.random()}."])
            rows.append((conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), role, text, 1))
    rows += [(99, i, "user" if i % 2 else "assistant", f"Turn {i % 1500}.", 1) for i in range(3000)] + [(None, 1, "user", "x", 1)]
    report, turns = c.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int").repartition(5))
    got, left = {r.conv_id: tuple(r)[1:] for r in report.collect()}, defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.place)):
        assert r.place == len(left[r.conv_id])
        left[r.conv_id].append((r.role, r.text))
    shas = {r.conv_id: r.sha256 for r in c.digests(turns).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn, role, text))
    del by_conv[None]
    assert got.keys() == by_conv.keys()
    for conv, its in by_conv.items():
        expected, out = plainly(its)
        assert got[conv] == expected and left[conv] == out, conv
        if out:
            assert shas[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_empty_table(spark):
    report, turns = c.repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and c.digests(turns).count() == 0
