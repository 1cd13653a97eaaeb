"""Conversation operators against brute force, on turns made up here."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from tidemark.llm.conversation_repair import COMPLETE, NEXT, cheapest_repair, repair, ways_through_turn
from tidemark.llm.radix_tree import DirectChildren, RadixTree
from tidemark.llm.turn_trie import shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, segment string, class string"
ROLES = ["system", "user", "assistant", None, "tool", ""]
TEXTS = ["Yes.", "No!", "Well, then", "", None, " \n", "Why?", "é."]


def made_up_turns(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(rng.randint(0, n // 6), rng.choice([None, *range(12)]), rng.choice(ROLES), rng.choice(TEXTS), "x", "y") for _ in range(n)]
    return rows + rows[:n // 10]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        found[conv_id].append((turn, role or "", text or ""))
    return {c: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode())) for c, turns in found.items()}


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest of all edits with up to two inserted turns."""
    best = None
    for edits in itertools.product("DKR", repeat=len(turns)):
        for places in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(len(turns) + 1), n) for n in range(3)):
            cost, last, done = 0, "", ""
            for at in range(len(turns) + 1):
                for _ in range(places.count(at)):
                    cost, last, done = cost + 5, NEXT[last], done + "I"
                if at == len(turns):
                    break
                (initial, fault), edit = turns[at], edits[at]
                done += edit
                if edit == "D":
                    cost += 2
                    continue
                legal = edit == "R" or initial == NEXT[last] or (last, initial) == ("", "s")
                if fault in ("blank", "duplicate") or not legal:
                    break
                cost, last = cost + (edit == "R") + 5 * (fault == "truncated"), NEXT[last] if edit == "R" else initial
            # Illegal edits leave the loop early.
            if at == len(turns) and last in COMPLETE:
                best = min(best or (cost, done), (cost, done))
    return best


def test_cheapest_repair_beats_every_other():
    rng = random.Random(3)
    for _ in range(120):
        turns = [(rng.choice("suua-"), rng.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        assert cheapest_repair([ways_through_turn(*turn) for turn in turns]) == every_repair(turns)


@pytest.mark.parametrize("segment_bits", [1, 10])
def test_repairs_keep_legal_turns_and_do_not_depend_on_segments(spark, segment_bits):
    rows = made_up_turns(1, 200)
    found = repair(spark, spark.createDataFrame(rows, SCHEMA), segment_bits)
    plans, repaired = {r["conv_id"]: r for r in found.plans.collect()}, defaultdict(list)
    for r in sorted(found.turns.collect(), key=lambda r: r["step"]):
        repaired[r["conv_id"]].append(r)
    assert plans.keys() == in_order(rows).keys()
    for conv_id, turns in in_order(rows).items():
        seen, steps, faults = set(), [], []
        for _, role, text in turns:
            said = text.rstrip()
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
            seen.add((role, text))
            steps.append(ways_through_turn(role[:1] if role[:1] in ("s", "u", "a") else "-", faults[-1]))
        plan = plans[conv_id]
        assert (plan["cost"], plan["audit"]) == cheapest_repair(steps)
        assert [plan[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        roles = "".join(r["role"][0] for r in repaired[conv_id])
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
        kept = iter(turn for turn, edit in zip(turns, plan["audit"].replace("I", "")) if edit != "D")
        for r in repaired[conv_id]:
            _, role, text = (None, r["role"], "") if r["edit"] == "I" else next(kept)
            assert r["text"] == text and (r["edit"] == "R" or r["role"] == role)


def test_repair_of_an_empty_table(spark):
    found = repair(spark, spark.createDataFrame([], SCHEMA))
    assert found.plans.count() == found.turns.count() == 0


def test_radix_tree_finds_all_keys_in_order():
    rng = random.Random(7)
    keys = {bytes(rng.choices(range(256 if n % 2 else 3), k=rng.randint(0, 6))) for n in range(4000)}
    tree = RadixTree(width=2)
    for key in rng.sample(sorted(keys), len(keys)):
        tree.insert(key, key)

    def walk(node, start):
        here = start + node.path
        if node.value is not None:
            assert node.value == here
            yield here
        for first, below in node.children.items():
            assert node.children.get(first) is below and below.path[0] == first
            yield from walk(below, here)

    assert list(walk(tree.root, b"")) == sorted(keys)
    assert isinstance(tree.root.children, DirectChildren)


def every_opening(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for opening, own in members.items():
        under = [o for o in members if o[:len(opening)] == opening]
        childless = [o for o in under if not any(p[:-1] == o for p in under if p)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in under if o)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(opening))
        nodes.append((min(own), len(opening), min(members[opening[:-1]]) if opening else None, len(own),
                      sum(len(o) == len(opening) + 1 for o in under), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=repr)


@pytest.mark.parametrize("classes_per_slice", [2, 20_000])
def test_openings_match_brute_force(spark, classes_per_slice):
    rows = made_up_turns(2, 150)
    # Copies, a conversation that another goes on from, and a hot first turn.
    rows += [(c, turn, "user", f"{turn}.", "x", "y") for c in range(100, 130) for turn in range(c % 7)]
    named = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {500, 501}], "conv_id long")
    found = shared_openings(spark, spark.createDataFrame(rows, SCHEMA), named, classes_per_slice).collect()
    conversations = {c: [t[1:] for t in turns] for c, turns in in_order(rows).items()} | {500: [], 501: []}
    assert sorted((tuple(r) for r in found), key=repr) == every_opening(conversations)


def test_openings_of_an_empty_table(spark):
    assert shared_openings(spark, spark.createDataFrame([], SCHEMA)).count() == 0
