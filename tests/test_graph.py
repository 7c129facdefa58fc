"""Connected components against a brute-force union-find."""

from __future__ import annotations

from gtmflow.operators.graph import linked_record_groups, smallest_reachable
from gtmflow.plans.models import Models


def union_find_groups(leads, opportunities):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for r in leads:
        if r.lead_id is not None:
            find(("lead", r.lead_id))
        if r.converted_opportunity_id is not None:
            find(("opportunity", r.converted_opportunity_id))
        if r.lead_id is not None and r.converted_opportunity_id is not None:
            union(("lead", r.lead_id), ("opportunity", r.converted_opportunity_id))
    for r in opportunities:
        if r.opportunity_id is not None:
            find(("opportunity", r.opportunity_id))
        if r.account_id is not None:
            find(("account", r.account_id))
        if r.opportunity_id is not None and r.account_id is not None:
            union(("opportunity", r.opportunity_id), ("account", r.account_id))
    members: dict = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        smallest = min(n[1].encode("utf-8") for n in nodes).decode("utf-8")
        for n in nodes:
            out[n] = (smallest, len(nodes))
    return out


def test_components_match_union_find(spark, sf001):
    m = Models(spark, sf001)
    expected = union_find_groups(m.leads.collect(), m.opportunities.collect())
    got = {(r.node_type, r.node_id): (r.group_id, r.group_size) for r in linked_record_groups(m.leads, m.opportunities).collect()}
    assert got == expected


def test_lone_and_chained_nodes(spark):
    # Made-up ids for the test.
    leads = spark.createDataFrame(
        [("L1", "O1"), ("L2", "O2"), ("L3", None), ("L4", "O9")], "lead_id string, converted_opportunity_id string"
    )
    opps = spark.createDataFrame([("O1", "A1"), ("O2", "A1"), ("O3", None)], "opportunity_id string, account_id string")
    got = {(r.node_type, r.node_id): (r.group_id, r.group_size) for r in linked_record_groups(leads, opps).collect()}
    assert got[("lead", "L1")] == ("A1", 5)
    assert got[("lead", "L3")] == ("L3", 1)
    assert got[("opportunity", "O3")] == ("O3", 1)
    assert got[("opportunity", "O9")] == ("L4", 2)


def test_a_lead_of_several_opportunities_links_them(spark):
    # Made-up ids for the test; L1 and O1 also show that types never mix.
    leads = spark.createDataFrame(
        [("L1", "O1"), ("L1", "O2"), ("L1", "O3"), ("L1", None), ("O1", "O4"), (None, "O5"), (None, None)],
        "lead_id string, converted_opportunity_id string",
    )
    opps = spark.createDataFrame([("O3", "A3"), (None, "A4"), (None, None)], "opportunity_id string, account_id string")
    got = sorted(tuple(r) for r in linked_record_groups(leads, opps).collect())
    assert got == sorted(
        [("lead", "L1", "A3", 5), ("opportunity", "O1", "A3", 5), ("opportunity", "O2", "A3", 5), ("opportunity", "O3", "A3", 5),
         ("account", "A3", "A3", 5), ("lead", "O1", "O1", 2), ("opportunity", "O4", "O1", 2), ("opportunity", "O5", "O5", 1),
         ("account", "A4", "A4", 1)]
    )


def test_smallest_reachable_on_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1050)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (7, 3)], "src long, dst long")
    got = {r.node: r.component for r in smallest_reachable(edges).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, 7, *range(1000, 1050))}
    assert got == expected
    assert smallest_reachable(edges.where("src < 0")).count() == 0
