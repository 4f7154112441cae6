"""Test URL rules and their propagation to aliases. All URLs and pages are synthetic."""

import re
from collections import defaultdict

import pytest

from rollbook.llm import queries
from rollbook.llm.queries_sql import URL_RULE_VERDICTS
from rollbook.llm.url_filter import evaluate_url_rules
from tests.llm.support import generate_text, run_sql
from tests.support.spark import NO_BROADCAST, settings
from tests.support.tables import to_multiset, read_rows

RULES = [
    ("bad.test", "/", "block"),
    ("ok.bad.test", "/", "allow"),
    ("Good.test", None, "allow"),
    ("good.test", "/ads/", "block"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "allow"),
    (None, "/", "block"),
    ("alone.test", "/", None),
]


def canonical_link_html(target):
    return f'<head><LINK href="{target}" rel=canonical></head>'


def meta_refresh_html(target):
    return f"<meta content='0; URL={target}' http-equiv='Refresh'>"


def mirror_page_html(title, article):
    return f"<h1>{title}</h1><ARTICLE class=x>\n{article}</ARTICLE><footer>{title}</footer>"


# Each case is (URL, HTML, expected rule, expected verdict, expected inherited rule).
CASES = [
    ("https://A.BAD.test/x?q#f", None, "bad.test/", "block", None),
    ("https://notbad.test/", "", None, "allow", None),
    ("https://ok.bad.test/", "", "ok.bad.test/", "allow", None),
    ("https://good.test?/ads/", "", "good.test", "allow", None),
    ("https://good.test/ads/1", "", "good.test/ads/", "block", None),
    ("https://good.test/ADS/1", "", "good.test", "allow", None),
    ("https://tie.test/", "", "tie.test/", "allow", None),
    ("https://alone.test/", canonical_link_html("/"), None, "allow", None),
    (
        "https://mirror.test/a",
        canonical_link_html("//bad.test/uncrawled"),
        None,
        "block",
        "bad.test/",
    ),
    (
        "https://mirror.test/b/c/d",
        meta_refresh_html("../.././a#top"),
        None,
        "block",
        "bad.test/",
    ),
    ("http://www.mirror.test:80/a/?utm_source=x", "", None, "block", "bad.test/"),
    ("https://mirror.test/a?page=2", "", None, "allow", None),
    (
        "https://bad.test/out",
        meta_refresh_html("http://t.test/?a&amp;b"),
        "bad.test/",
        "block",
        None,
    ),
    ("https://t.test/?a&b", "x" * 10**6, None, "block", "bad.test/"),
    (
        "https://bad.test/copy",
        canonical_link_html("https://good.test/p"),
        "bad.test/",
        "block",
        None,
    ),
    ("https://good.test/p", "", "good.test", "allow", None),
    (
        "https://fan.test/p",
        canonical_link_html("https://good.test/p"),
        None,
        "allow",
        None,
    ),
    (
        "https://c.test/",
        f"<!-- {canonical_link_html('https://bad.test/')} -->",
        None,
        "allow",
        None,
    ),
    (
        "https://s.test/",
        f"<script>'{meta_refresh_html('https://bad.test/')}'</script>",
        None,
        "allow",
        None,
    ),
    ("https://hop0.test/", "", None, "block", "bad.test/"),
    (
        "bad.test/no-scheme",
        canonical_link_html("https://bad.test/"),
        None,
        "allow",
        None,
    ),
    (None, canonical_link_html("https://bad.test/"), None, "allow", None),
    ("", None, None, "allow", None),
    ("https://" + "a." * 5000 + "bad.test/", None, "bad.test/", "block", None),
    (
        "https://bad.test/story",
        mirror_page_html("A", generate_text(1, 60)),
        "bad.test/",
        "block",
        None,
    ),
    (
        "https://copy.test/story",
        mirror_page_html("B", generate_text(1, 60)),
        None,
        "block",
        "bad.test/",
    ),
    (
        "https://short.test/s",
        meta_refresh_html("https://copy.test/story"),
        None,
        "block",
        "bad.test/",
    ),
    (
        "https://copy.test/other",
        mirror_page_html("B", generate_text(1, 61)),
        None,
        "allow",
        None,
    ),
    ("!", mirror_page_html("C", generate_text(1, 60)), None, "allow", None),
    (
        "https://bad.test/gone",
        mirror_page_html("A", "Not found"),
        "bad.test/",
        "block",
        None,
    ),
    ("https://copy.test/gone", mirror_page_html("B", "Not found"), None, "allow", None),
    ("https://open.test/", "<article>" * 10**5, None, "allow", None),
]
REDIRECT_CHAIN = [f"https://hop{n}.test/" for n in range(20)] + ["https://bad.test/end"]


def run_url_filter(spark, pages, rules=RULES, redirects=()):
    pages = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    colliding_columns = "host rule node targets article verdict".split()
    return evaluate_url_rules(
        pages.selectExpr("*", *(f"1 AS {name}" for name in colliding_columns)),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        spark.createDataFrame(redirects, "url string, target string"),
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_applies_rules_and_propagates_blocks_unless_an_alias_is_allowed(spark, joins):
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (None, CASES[8])]
    pages = [(page_id, *case[:2]) for page_id, case in cases_with_ids]
    with settings(spark, joins):
        result_df = run_url_filter(
            spark,
            pages,
            redirects=[
                *zip(REDIRECT_CHAIN, REDIRECT_CHAIN[1:]),
                (None, REDIRECT_CHAIN[0]),
            ],
        )
        verdicts = to_multiset(
            result_df.select("page_id", "rule", "verdict", "inherited_rule")
        )
    assert verdicts == to_multiset(
        (page_id, *case[2:]) for page_id, case in cases_with_ids
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert run_url_filter(spark, []).count() == 0
    rows = run_url_filter(
        spark, [(1, "x://É.A:1/B c?d", None), (2, None, None)], rules=[]
    ).collect()
    expected = {(1, "É.a:1", "/B c", None, "allow"), (2, "", "", None, "allow")}
    assert {row[:5] for row in rows} == expected


def test_job_applies_longest_matching_rule_and_blocks_mirrors_without_python_udfs(
    spark, medium_data
):
    columns, direct_verdicts = run_sql(medium_data, URL_RULE_VERDICTS)
    pages = read_rows(medium_data, "pages")
    articles = {page["page_id"]: page["html"].split("article>")[1] for page in pages}
    verdicts_by_article = defaultdict(set)
    for page_id, _, _, rule, verdict in direct_verdicts:
        if rule and len(articles[page_id]) > 256:
            verdicts_by_article[articles[page_id]].add(verdict)
    expected = [
        (*r[:4], "block") if verdicts_by_article[articles[r[0]]] == {"block"} else r
        for r in direct_verdicts
    ]
    result_df = queries.url_verdicts(spark, medium_data)
    assert (
        to_multiset(result_df.select(columns))
        == to_multiset(expected)
        != to_multiset(direct_verdicts)
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
