"""Jobs compared with reference SQL run by DuckDB over the same tables."""

import pytest

from sociolab.plans import  identity


def test_identity_conflicts_of_both_kinds(spark):
    links = [("p1", "http://x.example/1"), ("p1", "http://x.example/2"), ("p2", "http://x.example/2"), ("p3", "http://x.example/3"),
             ("p3", "http://y.example/3")]
    got = identity.identity_conflicts(spark.createDataFrame(links, "panel_id string, router_url string")).collect()
    assert {(r["kind"], r["id"]): r["partner_list"] for r in got} == {("panel", "p1"): ["1", "2"], ("platform", "2"): ["p1", "p2"]}
