"""Tests for URL rules against reference string matching, and template trees on synthetic sites."""

import re
import uuid

import pyarrow as pa

from skyledger.llm import queries
from skyledger.llm.url_templates import TemplateTreeConfig, is_junk_page, classify_urls
from skyledger.llm.urls import ALLOW, Rule
from tests.compare import to_records
from tests.llm.corpus import (
    make_arrow_table,
    ascii_lower,
    index_by_id,
    write_data_folder,
    make_df,
    generate_text,
    read,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELLED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "spam": pa.bool_()}
)


def assert_valid_url_rules(spark, data_dir):
    rows_by_id = index_by_id(queries.url_verdicts(spark, data_dir), "page_id")
    for page in read(data_dir, "pages"):
        host_and_path = re.split("[?#]", (page["url"] or "").partition("://")[2])[0]
        host = ascii_lower(host_and_path.partition("/")[0])
        path, row = host_and_path[len(host) :], rows_by_id.pop(page["page_id"])
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        _, rule, verdict = max(matching_rules, default=(0, None, row.verdict))
        assert row[1:5] == (host, path, rule, verdict) and verdict in ("allow", "block")
    assert not rows_by_id


def collect_url_verdicts(spark, labelled, **options) -> dict:
    pages_df = make_df(
        spark, [(n, *page) for n, page in enumerate(labelled)], LABELLED_SCHEMA
    )
    return {
        labelled[row.page_id][0]: row
        for row in classify_urls(pages_df, "spam", **options).collect()
    }


def test_rules_match_reference_on_sample(spark, sample_dir):
    assert_valid_url_rules(spark, sample_dir)


def test_rules_match_reference_on_edge_case_urls(spark, tmp_path):
    hosts = [
        "WWW.example.com",
        "a.www.example.com",
        "notexample.com",
        "com",
        "É.NET",
        "x.net:80",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/\n",
        "?/fr/",
        "#://net/es/",
        "/fr" * 9999,
    ]
    urls = [f"http://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "example.com/en/", "://example.com/en/", "x:///en/"]
    assert_valid_url_rules(
        spark,
        write_data_folder(
            tmp_path, pages=make_arrow_table(enumerate(urls), PAGES_SCHEMA)
        ),
    )


def test_labels_propagate_to_urls_with_same_template(spark):
    site = "https://shop.example"
    labelled = [
        (f"{site}/en/news/{generate_text(n, 1)}-{n}", n == 0) for n in range(60)
    ]
    labelled += [
        (f"{site}/{lang}/tag/{n}", True) for n in range(3) for lang in "abcdefgh"
    ]
    labelled += [(f"{site}/de/cart/{uuid.UUID(int=n * 7**40)}", True) for n in range(4)]
    labelled += [(f"{site}/fr/cart/{uuid.UUID(int=n * 7**40)}", True) for n in range(4)]
    labelled += [
        (f"{site}/{lang}/news/{n}", False) for n in range(6) for lang in "abcdefgh"
    ]
    expected = {
        f"{site}/it/tag/900": "block",
        f"{site}/it/cart/{uuid.UUID(int=3**80)}": "block",
        f"{site}/a/tag/legal": "allow",
        f"{site}/it/news/other": "allow",
        f"{site}/en/news/fresh": "allow",
        "https://other.example/a/tag/1": "allow",
    }
    rules = [Rule(ALLOW, "shop.example", "/a/tag/legal")]
    rows_by_url = collect_url_verdicts(
        spark, labelled + [(url, None) for url in expected], rules=rules
    )
    assert {url: rows_by_url[url].verdict for url in expected} == expected
    # No language has enough labels alone; pooled, they show that tag and cart pages are similar.
    assert rows_by_url[f"{site}/it/tag/900"].template.startswith(
        "/{a..it}/{cart..tag}/"
    )
    assert rows_by_url[labelled[0][0]].verdict == "allow"


def test_sparse_labels_are_smoothed_and_ties_are_blocked(spark):
    labelled = [
        ("http://one/x", True),
        *((f"http://good/{n}", False) for n in range(9)),
    ]
    assert collect_url_verdicts(spark, labelled)["http://one/x"].verdict == "allow"
    labelled = [(f"http://tie/{n}", n > 0) for n in range(4)]
    row = collect_url_verdicts(spark, labelled, tree=TemplateTreeConfig(smoothing=0))[
        "http://tie/0"
    ]
    assert (row.template, row.purity, row.verdict) == ("/{n}", 0.75, "block")


def test_handles_duplicates_nulls_and_empty_input(spark):
    rows = [(1, "http://a/b", None)] * 2 + [(None, None, None)]
    result_df = classify_urls(make_df(spark, rows, LABELLED_SCHEMA), "spam").select(
        "page_id", "host", "verdict"
    )
    assert to_records(result_df) == [
        (None, "", "allow"),
        (1, "a", "allow"),
        (1, "a", "allow"),
    ]
    assert classify_urls(make_df(spark, [], LABELLED_SCHEMA), "spam").count() == 0


def test_junk_pages_are_detected_from_visible_text(spark):
    text = generate_text(1, 80)
    pages = [
        f"<p>{text}</p>",
        f"<script>{text}</script>",
        "same " * 80,
        text.replace(" ", "$$ "),
    ]
    result_df = make_df(spark, enumerate([*pages, None])).select(
        "doc_id", is_junk_page("text")
    )
    assert [is_junk for _, is_junk in to_records(result_df)] == [
        False,
        True,
        True,
        True,
        None,
    ]
