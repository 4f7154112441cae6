"""DuckDB reference SQL for the parts of the `queries` results that can be expressed in SQL."""

import string

from rollbook.llm.queries import URL_RULES

_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

# Verdicts from direct rule matches only, before blocks are propagated to aliases.
URL_RULE_VERDICTS = f"""
WITH rules(suffix, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(suffix || prefix, length(suffix || prefix)) AS rule,
    coalesce(arg_max(verdict, length(suffix || prefix)), 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

# Benchmark leaks that are exact substring matches.
VERBATIM_LEAKS = """
SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)
"""

# Near-duplicate groups from the exact Jaccard similarity of all document pairs sharing a shingle.
NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c) AS shingle
    FROM (SELECT doc_id, unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c,
        generate_subscripts(words, 1) AS place FROM texts)
    WHERE c IS NOT NULL OR place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id, n
"""
