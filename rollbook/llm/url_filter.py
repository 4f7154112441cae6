"""Filter pages by URL rules and propagate each block to the aliases of the blocked URL.

URLs are aliases if they are transitively connected by redirects or canonical links, in either
direction. Mirrors rarely declare such a link, so pages with identical article content are treated
as implicitly linked, as search engines do. The module uses only built-in Spark expressions,
aggregations and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from rollbook.operators.columns import union_all
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A domain name has at most this many labels, so no rule can specify a longer suffix.
_MAX_HOST_LABELS = 127
# A shorter article may be boilerplate, such as an error message, shared by unrelated pages.
_MIN_MIRROR_ARTICLE_LENGTH = 256
_TRACKING_PARAMETER_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s<>]+)"""
)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    return _lower_ascii(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no `://`."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def _normalize_url(url: Column) -> Column:
    """Normalize URL variants that servers conventionally redirect to each other.

    Strips the scheme, `www.`, default port, trailing slash, tracking parameters and fragment.
    """
    host = regexp_replace(url_host(url), r"^www\.|:(?:80|443)$", "")
    path = regexp_replace(url_path(url), r"/(?:index\.html?)?$", "")
    query = regexp_replace(
        regexp_extract(url, r"^[^?#]*([^#]*)", 1), _TRACKING_PARAMETER_PATTERN, ""
    )
    return when(host != "", concat(host, path, regexp_replace(query, "[?&]$", "")))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a possibly relative link against `base_url`."""
    path, query_and_fragment = regexp_extract(link, "^[^?#]*", 0), regexp_extract(
        link, "[?#].*", 0
    )
    base_dir = regexp_replace(url_path(base_url), "/[^/]*$", "")
    absolute_path = (
        when(path.startswith("/"), path)
        .when(path == "", url_path(base_url))
        .otherwise(concat(base_dir, lit("/"), path))
    )
    origin = concat(lit("https://"), url_host(base_url))
    same_host_url = concat(
        origin, _remove_dot_segments(absolute_path), query_and_fragment
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .otherwise(same_host_url)
    )


def _extract_declared_targets(html: Column, url: Column) -> Column:
    """Extract a page's canonical link and meta refresh URLs, ignoring comments and scripts."""
    stripped_html = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    links = array(
        *(
            regexp_extract(stripped_html, pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    links = when(html.rlike("(?i)<(?:link|meta)[^<>]*(?:canonical|refresh)"), links)
    return transform(
        array_remove(links, ""),
        lambda link: _resolve_link(regexp_replace(link, "&amp;", "&"), url),
    )


def _article_digest(html: Column) -> Column:
    """Hash the content from the first `<article` to the last `</article`; null if too short."""
    article = regexp_extract(html, r"(?is)\A(?>.*?<article\b)(.*)</article", 1)
    return when(
        length(article) >= _MIN_MIRROR_ARTICLE_LENGTH, unhex(sha2(article, 256))
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Build (`url`, `target`) edges from redirects, canonical links and mirrors (to their min URL)."""
    declared_edges = pages.select("url", explode("targets").alias("target"))
    articles = pages.where(isnotnull("article") & (url_host(col("url")) != ""))
    url_bounds = articles.groupBy("article").agg(
        F.min("url").alias("target"), F.max("url").alias("last")
    )
    mirror_targets = materialize(url_bounds.where("target < last").drop("last"))
    mirror_edges = lookup(
        articles.select("page_id", "url", "article"), mirror_targets, "article", "inner"
    )
    edge_dfs = (
        [declared_edges, mirror_edges]
        if redirects is None
        else [declared_edges, mirror_edges, redirects]
    )
    return materialize(union_all(edges.select("url", "target") for edges in edge_dfs))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `url`, `rule` and `allowed` for each distinct URL's longest match; allow wins ties."""
    suffixes_sql = (
        f"transform(sequence(1, least(regexp_count(host, '[.]') + 1, {_MAX_HOST_LABELS})), "
        "n -> substring_index(host, '.', -n))"
    )
    rules_by_suffix = rules.where(col("verdict").isin("allow", "block")).select(
        _lower_ascii(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        (col("verdict") == "allow").alias("allowed"),
    )
    hosts = urls.withColumn("host", url_host(col("url"))).where("host != ''")
    host_suffixes = hosts.selectExpr("url", f"explode({suffixes_sql}) AS suffix")
    matches = lookup(host_suffixes, rules_by_suffix, "suffix", "inner")
    matches = matches.where(url_path(col("url")).startswith(col("prefix")))
    rank_sql = "struct(length(suffix || prefix), allowed, suffix || prefix AS rule)"
    best_matches = matches.groupBy("url").agg(expr(f"max({rank_sql}) AS best"))
    return best_matches.select("url", "best.rule", "best.allowed")


def _add_alias_class(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(
        df.withColumn("node", _normalize_url(col("url"))), components, "node"
    )
    return joined.withColumn("alias_class", coalesce("component", "node"))


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `alias_class` and `inherited_rule`.

    `pages` has `page_id`, `url` and `html`; `redirects`, from a crawl log, has `url` and `target`.
    `rules` has `host`, `path` and `verdict` (`allow` or `block`) and may be of any size. A rule
    matches its host and all subdomains by path prefix, and the longest match takes precedence.

    A page with no matching rule is blocked if any of its aliases, crawled or not, is blocked and
    none is explicitly allowed; `inherited_rule` is then the lexicographically smallest blocking
    rule. Other unmatched pages are allowed.

    A null or hostless URL matches no rule and has no aliases, and null HTML has no links. Each
    input row produces one output row, including duplicates and null ids, and empty input produces
    empty output. HTML is never truncated, and extra columns are ignored.
    """
    targets = _extract_declared_targets(col("html"), col("url")).alias("targets")
    article_digest = _article_digest(col("html")).alias("article")
    pages = materialize(pages.select("page_id", "url", targets, article_digest))
    links = _build_alias_edges(pages, redirects)
    edges = links.select(
        _normalize_url(col("url")).alias("a"), _normalize_url(col("target")).alias("b")
    )
    components = connected_components(edges.where("a != b"))

    urls = pages.select("url").union(links.select(explode(array("url", "target"))))
    rule_matches = materialize(_match_longest_rules(urls, rules))
    blocked_classes = materialize(
        _add_alias_class(rule_matches, components)
        .groupBy("alias_class")
        .agg(bool_or("allowed").alias("any_allowed"), F.min("rule").alias("class_rule"))
        .where("NOT any_allowed")
    )
    pages_with_class = _add_alias_class(pages.select("page_id", "url"), components)
    pages_with_rules = lookup(
        lookup(pages_with_class, blocked_classes, "alias_class"),
        rule_matches,
        "url",
        keys_from=pages,
    )
    return pages_with_rules.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        "rule",
        expr("if(coalesce(allowed, class_rule IS NULL), 'allow', 'block') AS verdict"),
        "alias_class",
        expr("if(rule IS NULL, class_rule, NULL) AS inherited_rule"),
    )
