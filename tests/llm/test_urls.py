import re
from itertools import product

import pytest

from paytally.llm import queries, sql
from paytally.llm.tables import SCHEMAS
from paytally.llm.urls import MAX_TRIE_BYTES, apply_url_rules
from tests.llm.corpus import ascii_lower, assert_matches_statement, create_documents_df
from tests.support import assert_rows_equal, create_df, collect_rows

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    *queries.URL_RULES,
    ("example.org", "/en/12/open", "allow"),
    ("A.Example.org", "/e", "allow"),
    ("example.org", "/ea", "allow"),
    ("example.org", "/ea", "block"),
    ("example.org", "/ea", "block"),
    ("org", "/en/12/open/and/a/long/way/down", "block"),
    ("net", None, "block"),
    ("com", "//", "block"),
]
HOSTS = "org example.org a.EXAMPLE.org badexample.org example.org. x.com".split()
HOSTS += ["É.net", "org:80", "u@x.org"]
PATHS = (
    "/ /es /es/ /en/1 /en/12/open/and/a/long/way/down! /en/12/opener /ea /ES/".split()
)
PATHS += ["", "//", "/de/x?/fr/", "?/es/", "#/"]
URLS = [
    *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
    *[
        None,
        "",
        "example.org/es/",
        "://",
        "://.org/\n/",
        "a?b=http://x.com/de/",
        "x://y://z.org/",
    ],
    "http://" + "a." * 2000 + "org" + "/b" * 20_000,
]


def reference_verdict(url, default):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in ((d.lower(), p or "", v) for d, p, v in RULES)
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


@pytest.mark.parametrize("max_trie_bytes", [MAX_TRIE_BYTES, 0])
def test_trie_and_join_apply_longest_matching_rule(spark, max_trie_bytes):
    rows = [*enumerate(URLS), (3, URLS[3]), (None, URLS[16])]
    pages_df = create_documents_df(spark, rows, SCHEMAS["pages"])
    rules_df = create_df(spark, RULE_SCHEMA, RULES)
    verdicts_df = apply_url_rules(
        pages_df, rules_df, "block", max_trie_bytes=max_trie_bytes
    )
    assert_rows_equal(
        verdicts_df,
        [(page_id, *reference_verdict(url, "block")) for page_id, url in rows],
    )


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_documents_df(spark, [(1, "http://a.org/")], SCHEMAS["pages"])
    rules_df = create_df(spark, RULE_SCHEMA, RULES)
    assert collect_rows(apply_url_rules(pages_df, rules_df.limit(0))) == [
        (1, "a.org", "/", None, "allow")
    ]
    assert collect_rows(apply_url_rules(pages_df.limit(0), rules_df)) == []


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("org", "/", None), ("org/a", "", "allow")]
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="needs a host"):
        apply_url_rules(
            create_documents_df(spark, [], SCHEMAS["pages"]),
            create_df(spark, RULE_SCHEMA, [rule]),
        )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.url_verdicts(spark, data_dir), data_dir, sql.URL_VERDICTS
    )
