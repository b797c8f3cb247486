"""Tests for URL filtering, checked against a brute-force reference implementation."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import get_physical_plan
from tests.support import row_multiset
from tieout.llm import url_filter

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def naive_verdict(host, path, rules):
    matches = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return max(matches, default=(0, 0, None, "allow"))[2:]


@pytest.fixture(scope="module")
def index(frame, tmp_path_factory):
    rules = [
        ("net", "/", "block"),
        ("Example.NET", "/en/", "allow"),
        ("any.org", None, "block"),
    ]
    conflicting_rules = [("both.org", "/", "allow"), ("both.org", "/", "block")]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("co", "m/", "block"),
    ]
    index_dir = str(tmp_path_factory.mktemp("rules"))
    return url_filter.build_rule_index(
        frame(RULES_SCHEMA, *rules, *conflicting_rules, *invalid_rules), index_dir
    )


def test_longest_matching_rule_takes_precedence(spark, frame, tmp_path):
    rng = random.Random(6)
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in product(["a", "ba", "é"], repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/é/z"]
    rules = [(*key, rng.choice(["allow", "block"])) for key in product(hosts, paths)]
    rules = rng.sample(rules, 70)
    url_filter.build_rule_index(
        frame(RULES_SCHEMA, *rules), str(tmp_path), rules_per_segment=20
    )
    reopened_index = url_filter.open_rule_index(spark, str(tmp_path))
    urls = list(product(hosts, paths))
    pages_df = frame(
        PAGES_SCHEMA, *enumerate(f"http://{host}{path}?q=/x" for host, path in urls)
    )
    actual = sorted(url_filter.apply_url_rules(pages_df, reopened_index).collect())
    assert [tuple(row[2:]) for row in actual] == [
        (*url, *naive_verdict(*url, rules)) for url in urls
    ]
    assert len(reopened_index.file_names) == 4


def test_edge_case_urls(frame, index):
    long_host = "a." * 200_000 + "net"
    expected = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.net/en/": ("", "", None, "block"),
        "HTTP://WWW.Example.NET/en/A#/b": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/\n://org/": (
            "example.net",
            "/EN/\n://org/",
            "net/",
            "block",
        ),
        "x://example.net?/en/": ("example.net", "", None, "block"),
        "x://É.any.org": ("É.any.org", "", "any.org", "block"),
        "x://both.org/": ("both.org", "/", "both.org/", "block"),
        "x://com/": ("com", "/", None, "block"),
        f"x://{long_host}/": (long_host, "/", "net/", "block"),
    }
    result_df = url_filter.apply_url_rules(
        frame(PAGES_SCHEMA, *enumerate(expected)), index, default="block"
    )
    assert {row.url: tuple(row[2:]) for row in result_df.collect()} == expected


def test_hash_collisions_are_resolved_by_key_comparison(tmp_path):
    # Simulate hash collisions by storing other keys under the digests of "a" and "b".
    digest_a, digest_b = (
        np.uint64(xxh64_intdigest(key, 42)).view(np.int64) for key in (b"a", b"b")
    )
    entries = pa.table(
        {
            "digest": [digest_a, digest_a, digest_a, digest_b],
            "key": ["x", "a", "y", "z"],
            "blocks": [1, 2, 3, 4],
        }
    )
    with pa.ipc.new_file(path := str(tmp_path / "segment"), entries.schema) as writer:
        writer.write_table(entries.sort_by("digest"))
    assert list(
        url_filter.DigestLookup({0: path}, 1).find(["b", "a", "c"], "blocks")
    ) == [(1, 2)]


def test_handles_duplicates_column_name_collisions_and_empty_tables(
    frame, index, tmp_path
):
    schema = f"{PAGES_SCHEMA}, host int, path int, rule int, verdict int"
    pages_df = frame(schema, *[(None, "x://net/", 1, 2, None, 4)] * 2)
    result_df = url_filter.apply_url_rules(pages_df, index)
    assert row_multiset(result_df) == {
        (None, "x://net/", "net", "/", "net/", "block"): 2
    }
    assert not re.search("Exchange|Join", get_physical_plan(result_df))
    assert url_filter.apply_url_rules(frame(schema), index).collect() == []
    empty_index = url_filter.build_rule_index(frame(RULES_SCHEMA), str(tmp_path))
    assert row_multiset(
        url_filter.apply_url_rules(pages_df, empty_index), "rule verdict"
    ) == {(None, "allow"): 2}


def test_remote_index_is_copied_to_executors(spark, frame, index):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./rules", index.folder
    )
    remote_index = url_filter.open_rule_index(spark, "viewfs://far/rules")
    result_df = url_filter.apply_url_rules(
        frame(PAGES_SCHEMA, (1, "x://a.net/")), remote_index
    )
    assert row_multiset(result_df, "verdict") == {"block": 1}


def test_rejects_invalid_verdict_and_existing_index(frame, index, tmp_path):
    with pytest.raises(ValueError, match="maybe"):
        url_filter.build_rule_index(
            frame(RULES_SCHEMA, ("net", "/", "maybe")), str(tmp_path)
        )
    with pytest.raises(FileExistsError):
        url_filter.build_rule_index(frame(RULES_SCHEMA), index.folder)
