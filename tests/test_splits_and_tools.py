"""Leak-free splits, tool choice and the tool catalogue, on built records and whole tables."""

from __future__ import annotations

import json
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from conftest import tables
from pyspark.sql import functions as F
from callprep import jobs, session
from callprep.operators.stats import tool_catalog
from callprep.plans import split as SP
from callprep.plans import tool_choice as TC

WORDS = "can you find the weather flight ticket for me in a big town today please show quick report".split()


def plain_groups(requests: dict[int, str], percent: int = 80) -> dict[int, int]:
    """Groups found by comparing every pair of requests."""
    sets = {}
    for i, text in requests.items():
        words = re.sub("([一-鿿])", r" \1 ", text.lower()).split()
        sets[i] = {" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))}
    name = {i: i for i in requests}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * percent]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return name


@pytest.mark.parametrize("per_bucket", [7, 1_000_000])
def test_draw_groups_comes_near_each_quota(spark, per_bucket):
    rng = random.Random(1)
    groups = [(i, f"t{i % 5}", rng.choice([1, 1, 1, 2, 5, 40])) for i in range(300)]
    quotas = {f"t{k}": q for k, q in enumerate([0, 1, 50, 200, 7])}
    df = spark.createDataFrame(groups, "group_id long, label string, size long")
    wanted = spark.createDataFrame(list(quotas.items()), "label string, quota long")
    taken = {r[0] for r in SP.draw_groups(df, wanted, 2025, groups_per_bucket=per_bucket).collect()}
    assert taken == {r[0] for r in SP.draw_groups(df.repartition(7), wanted, 2025).collect()}
    rows, largest = Counter(), Counter()
    for i, label, size in groups:
        rows[label] += size * (i in taken)
        largest[label] = max(largest[label], size)
    assert all(abs(rows[t] - q) * 2 <= largest[t] for t, q in quotas.items()) and rows["t0"] == 0


def _choices(rng: random.Random, ids: range) -> list[tuple]:
    """Made-up records that name their tool in the request, or hint at it by a word of its own."""
    tools = [f"{a}_{b}" for a in ("get", "find", "book") for b in ("weather", "flight", "ticket", "menu")]
    out = []
    for i in ids:
        tool = rng.choice(tools)
        said = tool.replace("_", " ") if i % 3 else f"hint{tools.index(tool)}"
        offered = rng.sample(tools, 4) + [tool]
        out.append((i, f"please {said} now", json.dumps([{"name": t} for t in sorted(offered)]), tool))
    return out


def test_answers_learn_from_the_subset_alone(spark):
    session.prepare(spark)
    rng = random.Random(3)
    train, test = _choices(rng, range(400)), _choices(rng, range(1000, 1200)) + [(2000, "anything", "[]", "x"), (2001, "", "[3]", "x")]
    schema = "record_id long, query string, tools string, label string"
    members = spark.createDataFrame([(s, *r) for s in (20, 400) for r in train[:s]], f"size long, {schema}")
    asked = spark.createDataFrame(test, schema)
    got = {(r["size"], r["record_id"]): r["predicted"] for r in TC.answers(members, asked, "record_id").collect()}
    assert len(got) == 2 * len(test) and None not in got.values()
    right = {s: sum(got[s, r[0]] == r[3] for r in test) / len(test) for s in (20, 400)}
    assert right[20] > 0.6 and right[400] > 0.9
    usual = Counter(r[3] for r in train)
    assert usual[got[400, 2000]] == max(usual.values())
    blind = TC.answers(members, asked.withColumn("label", F.lit("get_menu")), "record_id")
    assert {(r["size"], r["record_id"]): r["predicted"] for r in blind.collect()} == got


def test_tool_catalog(spark):
    session.prepare(spark)
    rows = [('[{"name":"a"},{"name":"a"},{"name":"b"}]', "a"), ('[{"name":"a"},3,{"name":4},{"x":1},{"name":""}]', "c"), ("[]", "a"),
            ("[]", "__UNKNOWN__"), ('[{"name":"A "}]', "A")]
    got = tool_catalog(spark.createDataFrame(rows, "tools string, label string"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", 2, 2, 1), ("b", 1, 0, 0), ("c", 0, 1, 1), ("", 1, 0, 0), ("__UNKNOWN__", 0, 1, 1), ("A ", 1, 0, 0), ("A", 0, 1, 1)}


def test_tool_catalog_of_all_snapshots(spark):
    folder = tables("odd")
    got = jobs.tool_catalog(spark, folder).collect()
    parts = [f(spark, folder).count() for f in (jobs.normalize_records, jobs.normalize_chat_records, jobs.normalize_chat_exports,
                                                jobs.normalize_typed_records)]
    assert sum(r["called"] for r in got) == sum(parts) and all(r["called"] - r["called_unoffered"] <= r["offered"] for r in got)


def test_tool_learning_curve_beats_guessing(spark):
    folder = tables("sf0.1")
    curve = jobs.tool_learning_curve(spark, folder).collect()
    ids = defaultdict(set)
    right = Counter()
    for r in curve:
        ids[r["size"]].add(r["_row_id"])
        right[r["size"]] += r["label"] == r["predicted"]
    assert set(ids) == {50, 200, 1000, 5000} and len({frozenset(x) for x in ids.values()}) == 1 and len(ids[50]) == 2000
    # a guess among the offered tools is right at most once in two records here
    assert all(n > 1500 for n in right.values())
