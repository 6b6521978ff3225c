"""Conversation operators against plain versions.  All turns are made up for the test."""

import heapq
import itertools
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from docferry.llm import conversation_trie, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"
SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def rows():
    """Conversations that share beginnings, with nulls, repeated rows and ties."""
    rng = random.Random(3)
    texts = ["Hello.", "And you?", "Yes", "", None, " \n", "日本語。", "No!", "x" * 50_000 + "."]
    out = []
    for c in range(120):
        roles = (["system"] if rng.random() < 0.3 else []) + ["user", "assistant"] * rng.randint(0, 4)
        for t, role in enumerate(roles):
            role = role if rng.random() < 0.9 else rng.choice([None, "tool", "user", "assistant", "system"])
            out.append((c, t, role, rng.choice(texts[:3 if t < 2 else None]), "extra", 7))
    out += [(200 + i, t, "user", "Hi.", None, None) for i in range(40) for t in range(3)]
    out += [(5, None, "user", "late", None, None), (None, 1, "user", "no conversation", None, None)] + out[7:9] * 2
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def conversations(rows):
    """The turns of each conversation in order, without turns that tie in ``turn``."""
    found = defaultdict(list)
    for c, t, role, text, *_ in rows:
        if c is not None:
            found[c].append((t is not None, t or 0, role or "", text or ""))
    return {c: sorted(ts) for c, ts in found.items()}


def plain_trie(paths):
    members, children = defaultdict(list), defaultdict(set)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[:d - 1]].add(path[:d])

    def below(node):
        return [node, *itertools.chain(*map(below, children[node]))]

    return Counter((
        len(n), m[0], members[n[:-1]][0] if n else None, len(m), len(children[n]), sum(not children[x] for x in below(n)),
        sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(n) if x)) for n, m in list(members.items()))


def test_trie_equals_a_plain_one(spark, turns, rows):
    trie = conversation_trie.build_trie(turns, spark.createDataFrame([(0,), (999,), (None,)], "conv_id long"))
    paths = {c: tuple((r, x) for *_, r, x in ts) for c, ts in conversations(rows).items()} | {999: ()}
    paths.setdefault(0, ())
    got = trie.nodes.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()
    assert Counter(map(tuple, got)) == plain_trie(paths)
    depth = {r["key"]: (r["depth"], r["conv_id"]) for r in trie.nodes.select("key", "depth", "conv_id").collect()}
    ends = defaultdict(list)
    for r in sorted(trie.ends.collect(), key=lambda r: r["first"]):
        ends[depth[r["key"]]] += r["conv_ids"]
    want = defaultdict(list)
    for c in sorted(paths):
        first = min(o for o in paths if paths[o][:len(paths[c])] == paths[c])
        want[len(paths[c]), first].append(c)
    assert ends == want


def test_trie_of_no_turns_is_empty(spark, turns):
    trie = conversation_trie.build_trie(turns.limit(0))
    assert trie.nodes.count() == trie.ends.count() == 0


@pytest.mark.parametrize("most", [(1, 1), (3, 2), (2, 50), (50, 7)])
def test_small_shards_add_up(monkeypatch, most):
    """A conversation may be cut anywhere: nodes and what is below them stay the same."""
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", most[0])
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", most[1])
    rng = random.Random(most[1])
    paths = {c: tuple((rng.choice("ab"), "é") for _ in range(rng.choice([0, 1, 2, 9]))) for c in range(30)}

    def table(heads):
        return pd.DataFrame([row for c, path in paths.items() for row in
                             [(c, None, 0, *heads.get(c, (-1, 0, 0)))] * (c in heads or not path) + [(c, a.encode(), 2, 0, 0, 0) for a, _ in path]],
                            columns=["conv_id", "digest", "size", "top", "leaves", "saved"])

    parts = pd.concat(conversation_trie.node_parts(iter([table({})])))
    nodes = parts.groupby("key").agg(depth=("depth", "max"), conv_id=("conv_id", "min"), n=("n_convs", "sum"), size=("size", "max"),
                                     parent=("parent_key", "first"), ends=("ends", "sum"))
    inner = set(nodes["parent"]) - {None}
    nodes["leaf"], nodes["own"] = [int(k not in inner) for k in nodes.index], (nodes["n"] - 1) * nodes["size"]
    heads = {c: (g["depth"].min(), g["leaf"].sum(), g["own"].sum()) for c, g in nodes.groupby("conv_id")}
    below = pd.concat(conversation_trie.chains_below(iter([table(heads)]))).groupby("key").sum()
    want = plain_trie(paths)
    assert sum(want.values()) == len(nodes) and sorted(itertools.chain(*nodes["ends"])) == sorted(paths)
    for key, node in nodes.iterrows():
        chain = nodes[(nodes["conv_id"] == node["conv_id"]) & (nodes["depth"] >= node["depth"])]
        more = below.loc[key] if key in below.index else {"leaves": 0, "saved": 0}
        found = node["depth"], node["conv_id"], node["n"], chain["leaf"].sum() + more["leaves"], chain["own"].sum() + more["saved"]
        assert found in {(d, c, n, leaves, saved) for d, c, _, n, _, leaves, saved in want}


def plain_repair(roles, faults):
    """Cheapest edits by trying all, cheapest first and then by letters."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, state, out = heapq.heappop(heap)
        if at == len(roles) and state in ("", "a"):
            return cost, edits, out
        if (at, state) in seen:
            continue
        seen.add((at, state))
        for r in set(follows[state]) - {"s"}:
            heapq.heappush(heap, (cost + 3, edits + "I", at, r, out + ((r, -1),)))
        if at == len(roles):
            continue
        heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state, out))
        if faults[at] in ("sound", "truncated"):
            extra = 3 * (faults[at] == "truncated")
            for r in follows[state]:
                if roles[at][:1] == r:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, r, out + ((r, at),)))
                if r != "s":
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, r, out + ((r, at),)))


def test_repairs_are_the_cheapest(turns, rows):
    rows = [r for r in rows if r[0] != 5]  # turns of equal number have no natural order
    plans = turn_repair.plan_repairs(turns.where("conv_id != 5")).cache()
    repaired = defaultdict(list)
    for r in turn_repair.apply_repairs(turns.where("conv_id != 5"), plans).collect():
        repaired[r["conv_id"]].append((r["place"], r["role"], r["text"]))
    want, texts = {}, {}
    for c, ts in conversations(rows).items():
        numbers, seen, faults = [t for known, t, *_ in ts if known], set(), []
        for *_, role, text in ts:
            end = text.strip(SPACE)[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "sound" if end in ".!?" else "truncated")
            seen.add((role, text))
        roles = [role for *_, role, _ in ts]
        illegal = sum((a or "o")[0] + (b or "o")[0] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, edits, out = plain_repair(roles, faults)
        want[c] = (max(numbers) - min(numbers) + 1 - len(set(numbers)), *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits)
        texts[c] = [(i, r, "" if at < 0 else ts[at][3]) for i, (r, at) in enumerate(out)]
    got = plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert {c: [(p, r[:1], x) for p, r, x in sorted(ts)] for c, ts in repaired.items()} == {c: ts for c, ts in texts.items() if ts}


def test_no_turns_need_no_repair(turns):
    plans = turn_repair.plan_repairs(turns.limit(0))
    assert plans.count() == turn_repair.apply_repairs(turns.limit(0), plans).count() == 0


def test_long_conversations_are_repaired():
    endings = [turn_repair.NOTHING_LEFT]
    signature = "ux" + "ua" * 20_000 + "U"
    for sign in signature[::-1]:
        endings.append(turn_repair.before(sign, endings[-1]))
    assert endings[-1].cost[turn_repair.START] == 11
    assert turn_repair.cheapest_edits(signature, endings) == "KDI" + "K" * 40_000 + "D"
