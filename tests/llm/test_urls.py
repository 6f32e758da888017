"""Tests for URL rules and trust propagation. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import table
from tests.support.compare import (
    collect_as_dict,
    get_physical_plan,
    collect_sorted_rows,
)
from tillvoice.llm.queries import URL_RULES
from tillvoice.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_links,
    compute_host_trust,
    classify_urls,
)


def pages(spark, rows: list[tuple]):
    return table(spark, rows, page_id="int64", url="string", html="string")


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://W.Example.ORG/es/1?q=/a#b": (
            "w.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://lone.org?to=http://a.com/de/": ("lone.org", "", None, ALLOW),
        "http://É.com/de/\nx#y": ("É.com", "/de/\nx", "com/de/", BLOCK),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "file:///de/": ("", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "://" + "a." * 50_000 + "net": ("a." * 50_000 + "net", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (None, 1, 1)]
    result_df = classify_urls(pages(spark, rows), URL_RULES, steps=2)
    assert set(
        collect_sorted_rows(result_df, "host", "path", "rule", "verdict")
    ) == set(cases.values())
    assert result_df.count() == len(rows) and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result_df)
    )


def test_extracts_only_anchor_links_with_a_host(spark):
    html = """<A class=x HREF = 'HTTP://One.net?a'> <a href=//two.net> <a href="/local">
        <img src="http://no.net/"> <a data-href="http://no.net/"> <a href="mailto:a@no.net">"""
    result_df = extract_host_links(
        pages(spark, [(1, "http://a.net/", html), (2, None, html)])
    )
    assert collect_sorted_rows(result_df) == [
        ("a.net", "one.net"),
        ("a.net", "two.net"),
    ]


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good.test": ["news.test"],
        "news.test": ["spam.test"],
        "farm.test": ["spam.test"],
        "feeder.test": ["farm.test"],
        "spam.test": ["victim.test"],
        "victim.test": [],
        "casino.test": [],
    }
    rows = [
        (1, f"http://{host}/", make_html_links(*targets))
        for host, targets in links.items()
    ]
    rows.append((2, "http://www.casino.test/", ""))
    seeds = {"good.test": ALLOW, "spam.test": BLOCK, "www.casino.test": BLOCK}
    rules = [UrlRule(verdict, host, "/") for host, verdict in seeds.items()]
    verdict_by_host = collect_as_dict(
        classify_urls(pages(spark, rows), rules, steps=5), "host", "verdict"
    )
    blocked = {host for host, verdict in verdict_by_host.items() if verdict == BLOCK}
    assert blocked == {
        "spam.test",
        "farm.test",
        "feeder.test",
        "casino.test",
        "www.casino.test",
    }


def test_trust_scores_on_skewed_graph_match_dense_iteration(at_scale):
    rng, hosts = random.Random(2), range(40)
    links = [
        (rng.choice(hosts), rng.choice([0, rng.choice(hosts)])) for _ in range(150)
    ]
    seeds = np.array(
        [[rng.choice([0, 0, 0.5, 1]) for _ in range(2)] for _ in hosts], float
    )
    adjacency = np.zeros((len(hosts), len(hosts)))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    expected = seeds.copy()
    for direction, matrix in enumerate([adjacency, adjacency.T]):
        for _ in range(7):
            contributions = expected[:, direction] / np.maximum(matrix.sum(axis=1), 1)
            expected[:, direction] = seeds[:, direction] + 0.85 * contributions @ matrix

    actual = np.zeros_like(expected)
    for host, *scores in compute_host_trust(
        at_scale.createDataFrame(links, "source long, target long"),
        at_scale.createDataFrame(
            zip(hosts, *seeds.T.tolist()), ["host", "trust", "distrust"]
        ),
        damping=0.85,
        steps=7,
    ).collect():
        actual[host] = scores
    assert actual == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), URL_RULES).isEmpty()
