import re

import pytest
from pyspark.sql.functions import col

from flagfall.llm import plans
from flagfall.llm.url_filter import PathTemplateFilter, UrlRule, is_junk_page
from flagfall.sources.scratch import create_small_df
from tests.comparing import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import collect_row_counts, make_sentence


def pages(spark, rows):
    return create_small_df(
        spark,
        [{"url": url, "bad": is_bad} for url, is_bad in rows],
        "url string, bad boolean",
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?x=/b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/://y.org/": ("com", "/de/://y.org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://É.net/a\nb": ("É.net", "/a\nb", None, "allow"),
        "http://a.net" + "/deep" * 20_000: ("a.net", "/deep" * 20_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    duplicated_df = pages(spark, [(url, None) for url in [*cases, *cases]])
    input_df = corpus.with_clashing_columns(duplicated_df, "host", "template", "shape")
    verdicts_df = PathTemplateFilter(plans.URL_RULES, depth=2).judge(
        input_df, col("bad")
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))
    expected = {(url, *result, "mine"): 2 for url, result in cases.items()}
    assert (
        collect_row_counts(
            verdicts_df, "url", "host", "path", "rule", "verdict", "shape"
        )
        == expected
    )


def test_merges_similar_branches_and_classifies_unlabelled_pages(spark):
    def make_section_rows(host: str, section: str, bad_count: int, good_count: int):
        labels = [True] * bad_count + [False] * good_count + [None] * 3
        urls = [
            f"http://{host}/{section}/{make_sentence((section, i), 1)}/{i}"
            for i in range(len(labels))
        ]
        return list(zip(urls, labels))

    rows = (
        make_section_rows("a.net", "tag", 10, 0)
        + make_section_rows("a.net", "search", 9, 1)
        + make_section_rows("a.net", "news", 1, 19)
    )
    rows += (
        make_section_rows("a.net", "help", 2, 0)
        + make_section_rows("b.net", "tag", 0, 10)
        + [("http://a.net/tag/kept/1", None)]
    )
    rules = [
        UrlRule("allow", "a.net", "/tag/kept"),
        UrlRule("allow", "b.net", "/x"),
        UrlRule("block", "b.net", "/x"),
    ]
    verdicts_df = PathTemplateFilter(rules).judge(
        pages(spark, [*rows, ("http://b.net/x", None)]), col("bad")
    )
    assert collect_row_counts(verdicts_df, "host", "template", "verdict") == {
        ("a.net", "/{search..tag}/*/{n}", "block"): 26,
        ("a.net", "/{search..tag}/*/{n}", "allow"): 1,
        ("a.net", "/news/*/{n}", "allow"): 23,
        ("a.net", "/help/*/{n}", "allow"): 5,
        ("b.net", "/tag/*/{n}", "allow"): 13,
        ("b.net", "/*", "block"): 1,
    }
    host_bad_share = (22 + 5 * 0.2) / (43 + 5)
    assert verdicts_df.where("path LIKE '/help%'").first().bad_share == pytest.approx(
        (2 + 5 * host_bad_share) / (2 + 5)
    )


def test_flags_short_or_symbol_heavy_pages_as_junk(spark):
    body = make_sentence(1, 60)
    cases = {
        f"<p>{body}</p>": False,
        f"<script>{body}</script>hi": True,
        body.replace(" ", "$$$ "): True,
        None: None,
    }
    df = create_small_df(spark, [{"html": html} for html in cases], "html string")
    labelled_df = df.select("html", is_junk_page(col("html")))
    assert dict(labelled_df.collect()) == cases


def test_empty_input_produces_no_verdicts(spark):
    assert PathTemplateFilter().judge(pages(spark, []), col("bad")).isEmpty()
