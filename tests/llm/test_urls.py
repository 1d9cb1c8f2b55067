"""All hosts and pages in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries, urls
from creditloom.llm.corpus import read_table
from creditloom.llm.urls import UrlRule
from creditloom.session import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import index_by_key


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def make_html_links(*hosts: str) -> str:
    return "".join(
        f'<A class="x" HREF="https://{host}/page">link</A>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/x?q=/fr/#top": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://x.net/es/": ("example.com", "", None, "allow"),
        "x://net/es/\n"
        + "y" * 50_000: ("net", "/es/\n" + "y" * 50_000, "net/es/", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *queries.URL_RULES,
        UrlRule("allow", "tie.test", "/"),
        UrlRule("block", "tie.test", "/"),
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)]
    classified = (
        urls.classify_pages(pages(spark, rows * 2), rules, max_distrust=9, steps=1)
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in classified[::2]] == list(
        expected.values()
    ) and classified[::2] == classified[1::2]


def test_host_is_penalised_only_for_outbound_links(spark):
    links = {
        "bad.test": ["victim.test"],
        "feeder.test": ["bad.test"],
        "farm.test": ["feeder.test"],
        "good.test": ["vouched.test"],
        "vouched.test": ["worse.test"],
        "worse.test": [],
        "victim.test": [],
    }
    rules = [
        UrlRule("block", "bad.test", ""),
        UrlRule("block", "worse.test", ""),
        UrlRule("allow", "good.test", ""),
    ]
    rows = [
        (None, f"http://{host}/", make_html_links(*targets))
        for host, targets in links.items()
    ]
    classified = index_by_key(
        urls.classify_pages(pages(spark, rows), rules, steps=3), "host"
    )
    assert [
        classified[f"{name}.test"]["verdict"] for name in ("feeder", "farm", "victim")
    ] == ["block", "block", "allow"]
    assert (
        classified["good.test"]["distrust"] > 0.2
        and classified["good.test"]["verdict"] == "allow"
    )
    assert (
        classified["vouched.test"]["trust"] > 0 == classified["victim.test"]["distrust"]
    )


def test_host_edges_include_links_and_parent_domain(spark):
    html = (
        make_html_links("B.test", "b.test", "m.a.test")
        + "<a href=//c.test><a href='/own'><img src='http://d.test/'>"
    )
    rows = [
        (1, "http://m.a.test/", html),
        (2, None, html),
        (3, "http://192.0.2.1/", "<a data-href='http://e.test'>"),
    ]
    edges = [
        ("a.test", "m.a.test"),
        ("m.a.test", "a.test"),
        ("m.a.test", "b.test"),
        ("m.a.test", "c.test"),
    ]
    assert sorted(urls.build_host_edges(pages(spark, rows)).collect()) == edges


def test_reputation_matches_personalised_pagerank(spark, monkeypatch):
    monkeypatch.setattr(urls, "EDGES_PER_PART", 4)
    rng = random.Random(3)
    num_hosts = 30
    damping = 0.3
    edges = {
        (rng.choice([0, rng.randrange(25)]), rng.choice([1, rng.randrange(num_hosts)]))
        for _ in range(150)
    }
    seeds = np.array(
        [[rng.choice([0, 0, 0.5, 1]) for _ in range(num_hosts)] for _ in range(2)]
    )
    reputation_df = urls.compute_host_reputation(
        create_small_df(
            spark, (map(str, edge) for edge in edges), "source string, target string"
        ),
        spark.createDataFrame(
            pa.table(
                {
                    "host": list(map(str, range(num_hosts))),
                    "trust": seeds[0],
                    "distrust": seeds[1],
                }
            )
        ),
        damping,
        steps=8,
    )
    scores = index_by_key(reputation_df, "host")
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*zip(*edges, strict=True)] = 1
    for metric, matrix, seed in (
        ("trust", adjacency, seeds[0]),
        ("distrust", adjacency.T, seeds[1]),
    ):
        transitions = np.array(
            [row / row.sum() if row.any() else seed / seed.sum() for row in matrix]
        )
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T, (1 - damping) * seed
        )
        assert [
            scores.get(str(host), {metric: 0})[metric] for host in range(num_hosts)
        ] == pytest.approx(expected, abs=1e-3)


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert urls.classify_pages(pages(spark, []), [], steps=1).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        urls.classify_pages(pages(spark, []), [UrlRule("deny", "a.test", "/")])


def test_page_verdicts_classifies_every_page(spark, dirty_data):
    classified = index_by_key(queries.page_verdicts(spark, dirty_data), "page_id")
    assert len(classified) == read_table(spark, dirty_data, "pages").count()
    assert {row["verdict"] for row in classified.values()} == {"allow", "block"}
