"""Tests for URL rules and trust propagation. All hosts and pages are fictional."""

import numpy as np
import pytest

from driftwork.llm.frames import literal_table
from driftwork.llm.jobs import URL_RULES
from driftwork.llm.urls import (
    RULE_SCHEMA,
    PropagationConfig,
    classify_urls,
    extract_linked_hosts,
    propagate_trust,
)
from tests.llm.support import (
    assert_no_python_udfs,
    index_by_id,
    with_conflicting_columns,
)

FAST_PROPAGATION = PropagationConfig(tolerance=0.5, kinship=0)


def create_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "page_id bigint, url string, html string"
    )


def build_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.COM/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://m.example.com/EN/": ("m.example.com", "/EN/", "com/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com?next=http://a.net/es/": ("example.com", "", None),
        "x://net/fr/\nmore#/": ("net", "/fr/\nmore", "net/fr/"),
        "http://É.telnet/es/": ("É.telnet", "/es/", None),
        "http://a.net:80/es/": ("a.net:80", "/es/", None),
        "http://" + "a." * 5000 + "com/": ("a." * 5000 + "com", "/", "com/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = with_conflicting_columns(
        create_pages_df(spark, [(url, None) for url in cases]), "host", "rule", "links"
    )
    rules = literal_table(
        spark, [*URL_RULES * 2, (None, "/", "block"), ("com", "/e", None)], RULE_SCHEMA
    )
    classified_df = classify_urls(pages.union(pages), rules, settings=FAST_PROPAGATION)
    assert_no_python_udfs(classified_df)
    rows = classified_df.collect()
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES}
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule) == cases[row.url]
        assert (row.verdict, row.links) == (verdicts.get(row.rule, "allow"), "clash")


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    html_by_host = {
        "good.test": build_links_html("cited.test", "vouched.test"),
        "bad.test": build_links_html("victim.test"),
        "shill.test": build_links_html("bad.test", "shill.test") * 50,
        "second-shill.test": build_links_html("shill.test"),
        "cited.test": "",
        "victim.test": "",
        "loner.test": None,
    }
    rules = [
        ("good.test", "", "allow"),
        ("bad.test", "", "block"),
        ("bad.test", None, "allow"),
    ]
    pages = create_pages_df(
        spark, [(f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    classified_df = classify_urls(
        pages, literal_table(spark, rules, RULE_SCHEMA), settings=FAST_PROPAGATION
    )
    rows_by_host = index_by_id(
        classified_df.select("host", "verdict", "trust", "distrust")
    )
    blocked_hosts = {
        host for host, row in rows_by_host.items() if row.verdict == "block"
    }
    assert blocked_hosts == {"bad.test", "shill.test", "second-shill.test"}
    assert rows_by_host["cited.test"].trust > 0 == rows_by_host["victim.test"].distrust


def test_propagation_matches_exact_pagerank_solution(spark):
    rng = np.random.default_rng(4)
    weights = rng.random((25, 25)) * (rng.random((25, 25)) < 0.08)
    seeds = rng.random((25, 2)) * (rng.random((25, 2)) < 0.3)
    edges = [
        (str(src), str(dst), weights[src, dst]) for src, dst in np.argwhere(weights)
    ]
    scores_by_host = index_by_id(
        propagate_trust(
            literal_table(spark, edges, "source string, target string, weight double"),
            literal_table(
                spark,
                [(str(host), *row) for host, row in enumerate(seeds)],
                "host string, trust double, distrust double",
            ),
            PropagationConfig(damping=0.5, tolerance=1e-4),
        )
    )
    for score_col, adjacency, seed_scores in zip(
        ("trust", "distrust"), (weights, weights.T), seeds.T, strict=True
    ):
        adjacency = np.where(
            adjacency.any(axis=1, keepdims=True), adjacency, seed_scores
        )
        transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
        expected = np.linalg.solve(
            np.eye(25) - 0.5 * transition_matrix.T, 0.5 * seed_scores
        )
        actual = [
            scores_by_host[str(host)][score_col] if str(host) in scores_by_host else 0
            for host in range(25)
        ]
        assert actual == pytest.approx(expected, abs=1e-3)


def test_extracts_links_only_from_anchors_with_a_host(spark):
    html = """<A class=x HREF='HTTP://One.test/a'> <a href=//two.test> <a href="/local">
        <img src="http://no.test"> <a data-href="http://no.test"> <a href="mailto:a@no.test">"""
    hosts = (
        create_pages_df(spark, [("", html + "<a " * 20_000)])
        .select(extract_linked_hosts("html"))
        .first()[0]
    )
    assert hosts == ["one.test", "two.test"]


def test_handles_empty_input(spark):
    assert classify_urls(
        create_pages_df(spark, []),
        literal_table(spark, [], RULE_SCHEMA),
        settings=FAST_PROPAGATION,
    ).isEmpty()
