"""Detect licenses by sentence matching (German, Manabe and Inoue, 2010) in a single scan.

Legal sentences are normalized and mapped to known sentence ids. Ordered rules then map sequences
of ids to licenses. An unknown legal sentence breaks a sequence, so a license with an added clause
is reported for review rather than misclassified as the original.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rollbook.functions.text import lower_case
from rollbook.llm.corpus import select_id_and_text
from rollbook.llm.license_rules import (
    LEGAL_KEYWORDS,
    PREAMBLE_SENTENCE_ID,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN_LICENSE = "unknown"

# Split on a period (except after an abbreviation) or a line with no words. Other newlines are wraps.
_SENTENCE_END_PATTERN = r"\.(?<!\b(?:v|inc|ltd|co|corp)\.)\s+|\n\W*\n"


def _has_legal_keyword(text: Column) -> Column:
    return reduce(operator.or_, (text.contains(keyword) for keyword in LEGAL_KEYWORDS))


def _normalize_sentence(sentence: Column) -> Column:
    words = regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")
    return replace(words, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the matching pattern ids in text order; several can match if periods are missing."""
    positions = (
        struct(
            regexp_instr(sentence, lit(rf"\b{pattern}")).alias("at"),
            sentence_id.alias("id"),
        )
        for sentence_id, pattern in zip(map(lit, patterns), patterns.values())
    )
    matches = sort_array(
        F.filter(array(*positions), lambda position: position["at"] > 0)
    )
    return regexp_replace(array_join(matches["id"], " "), "^$", UNKNOWN_LICENSE)


def _apply_license_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each sequence of sentence ids that matches a rule with `=<license>`."""
    sequence = concat(lit(" "), sentence_ids, lit(" "))
    for rule in rules:
        pattern = f" (?:{PREAMBLE_SENTENCE_ID} )?{rule.sentences}(?= )"
        sequence = regexp_replace(sequence, pattern, f" ={rule.license}")
    return sequence


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Return `doc_id`, sorted `licenses`, the most restrictive `terms` and match details per row.

    `sentence_ids` lists the legal sentences in order, and `unmatched` lists those no rule matched.
    Texts are never truncated. Empty or null texts and texts without a license get empty arrays and
    null `terms`. Rows are processed independently, so duplicates and null ids are preserved. Empty
    input produces empty output, and extra columns are ignored.
    """
    text = col("text")
    legal_sentences = transform(
        F.filter(split(text, _SENTENCE_END_PATTERN), _has_legal_keyword),
        _normalize_sentence,
    )
    sentence_ids = array_join(
        transform(legal_sentences, lambda s: _match_sentence_ids(s, patterns)), " "
    )
    licenses = sort_array(array_distinct(regexp_extract_all("ruled", lit("=([^ ]+)"))))
    licenses_by_category = {
        category: [rule.license for rule in rules if rule.terms == category]
        for category in LICENSE_CATEGORIES
    }
    category_matches = (
        when(arrays_overlap("licenses", lit(licenses_by_category[category])), category)
        for category in LICENSE_CATEGORIES[::-1]
    )
    return (
        select_id_and_text(docs)
        .withColumn("text", lower_case(text))
        .withColumn(
            "identifiers", when(_has_legal_keyword(text), sentence_ids).otherwise("")
        )
        .withColumn("ruled", _apply_license_rules(col("identifiers"), rules))
        .withColumn("licenses", licenses)
        .select(
            "doc_id",
            "licenses",
            coalesce(*category_matches).alias("terms"),
            regexp_extract_all("identifiers", lit("([^ ]+)")).alias("sentence_ids"),
            regexp_extract_all("ruled", lit(" ([^= ]+)")).alias("unmatched"),
        )
    )
