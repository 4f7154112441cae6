"""Load enrolments in bulk with the same result as upserting them one row at a time.

Each stored enrolment and each valid sheet row is a *claim* by an enrolment code on a natural key.
A claim is rejected if another code holds that key at that point, which in turn depends on earlier
claims. Three steps resolve this exactly:

1. Apply all claims on keys that only one code ever claims. This covers nearly all of them.
2. Iterate over the rest, resolving claims whose key is definitely free or definitely taken. These
   passes scale to groups of any size, so they break up the large components that form around
   placeholder codes. Iteration continues only while it halves the number of open claims, so the
   number of passes is logarithmic.
3. The remaining claims form dependency chains. Replay each connected component once, streaming
   its claims in order while tracking the holders of each key.

Each open claim has an upper bound (`release`) and a lower bound (`held_until`) on when its code
releases the key.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from rollbook.model import ENROLMENTS, SOURCE_POSITION_COLUMNS, ENROLMENT_NATURAL_KEY
from rollbook.operators.buckets import aggregate_by_key, bucketed_join
from rollbook.operators.columns import drop_null_keys, union_all
from rollbook.operators.constraints import ACCEPTED, UQ, has_outcome
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup
from rollbook.operators.membership import lookup_exceptions, bloom_semi_join
from rollbook.operators.ordered import with_running_min_max, with_sequence
from rollbook.plans.imports import load_enrolments, outcomes_table_name
from rollbook.plans.outcomes import (
    ParentTables,
    prepare_table_rows,
    classify_rows,
    keep_last_accepted,
)
from rollbook.sources.scratch import (
    materialize,
    materialize_compressed,
    materialize_with_count,
)
from rollbook.sources.warehouse import Warehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENROLMENT_KEY = ENROLMENTS.key
_MAX_SEQ = (1 << 63) - 1


def _replay_claims(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `seq` of each rejected claim. The input must be sorted by `component` and `seq`."""
    holders: dict[tuple, dict[str, int]] = defaultdict(dict)
    key_by_code, current_component = {}, None
    for batch in batches:
        columns, rejected_seqs = (
            "component",
            "seq",
            _ENROLMENT_KEY,
            "applied",
            "release",
            *ENROLMENT_NATURAL_KEY,
        ), []
        claims = zip(*(batch[name].to_pylist() for name in columns))
        for component, seq, code, is_applied, release_seq, *key_values in claims:
            if component != current_component:
                holders, key_by_code, current_component = (
                    defaultdict(dict),
                    {},
                    component,
                )
            natural_key = tuple(key_values)
            if not is_applied:
                if any(
                    holder != code and holder_release > seq
                    for holder, holder_release in holders[natural_key].items()
                ):
                    rejected_seqs.append(seq)
                    continue
                holders[natural_key].clear()
            if code in key_by_code:
                holders[key_by_code[code]].pop(code, None)
            key_by_code[code], holders[natural_key][code] = natural_key, release_seq
        yield pa.record_batch({"seq": pa.array(rejected_seqs, pa.int64())})


def _prune_claims(
    claims_df: DataFrame, open_keys_df: DataFrame
) -> tuple[DataFrame, int]:
    """Update each claim's release bounds; return the claims on unresolved keys and their count."""
    lookahead_columns = {
        "next_applied": expr("if(applied, seq, NULL)"),
        "next_claim": col("seq"),
    }
    release_bounds = {
        "release": least("release", "next_applied"),
        "held_until": least("release", "next_claim"),
    }
    bounded_df = with_running_min_max(
        claims_df, [_ENROLMENT_KEY], least=lookahead_columns, ahead=True
    ).withColumns(release_bounds)
    unresolved_df = lookup(
        bounded_df.drop(*lookahead_columns),
        open_keys_df,
        ENROLMENT_NATURAL_KEY,
        "semi",
        keys_from=claims_df,
    )
    return materialize_with_count(unresolved_df)


def _contested_claims(claims_df: DataFrame) -> tuple[DataFrame, int]:
    """Return and count the claims on keys claimed by multiple codes, at least one from the sheet."""
    is_contested = expr(
        f"min({_ENROLMENT_KEY}) != max({_ENROLMENT_KEY}) AND count(src_file) > 0"
    ).alias("contested")
    claim_keys_df = claims_df.select(_ENROLMENT_KEY, *ENROLMENT_NATURAL_KEY, "src_file")
    flagged_keys_df = aggregate_by_key(
        claim_keys_df,
        ENROLMENT_NATURAL_KEY,
        lambda df: df.groupBy(*ENROLMENT_NATURAL_KEY).agg(is_contested),
    )
    contested_keys_df = materialize(flagged_keys_df.where("contested"))
    codes_df = materialize(
        bloom_semi_join(claim_keys_df, contested_keys_df.select(*ENROLMENT_NATURAL_KEY))
        .select(_ENROLMENT_KEY)
        .distinct()
    )
    affected_df = lookup(
        bloom_semi_join(claims_df, codes_df), contested_keys_df, ENROLMENT_NATURAL_KEY
    ).selectExpr(
        _ENROLMENT_KEY,
        *ENROLMENT_NATURAL_KEY,
        "slice",
        "seq",
        "src_file IS NULL OR contested IS NULL AS applied",
        f"{_MAX_SEQ} AS release",
    )
    return _prune_claims(materialize(affected_df), contested_keys_df)


def _resolve_claims_once(claims_df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Run one pass; return the rejected claims, the remaining claims and the remaining count."""
    running_bounds_df = with_running_min_max(
        claims_df,
        ENROLMENT_NATURAL_KEY,
        least={"low_code": col(_ENROLMENT_KEY)},
        greatest={
            "high_code": col(_ENROLMENT_KEY),
            "surely_taken_until": expr("if(applied, held_until, NULL)"),
            "maybe_taken_until": col("release"),
        },
    )
    is_key_free = f"coalesce(maybe_taken_until <= seq OR low_code = {_ENROLMENT_KEY} AND high_code = {_ENROLMENT_KEY}, true)"
    status_columns = {
        "refused": expr("NOT applied AND coalesce(surely_taken_until > seq, false)"),
        "spent": expr("applied AND held_until = release"),
        "applied": expr(f"applied OR {is_key_free}"),
    }
    flagged_df = materialize(
        running_bounds_df.withColumns(status_columns).select(
            *claims_df.columns, "refused", "spent"
        )
    )
    remaining_df = flagged_df.where("NOT refused AND NOT spent").select(
        claims_df.columns
    )
    open_keys_df = (
        remaining_df.where("NOT applied").select(*ENROLMENT_NATURAL_KEY).distinct()
    )
    return flagged_df.where("refused").select("seq"), *_prune_claims(
        remaining_df, open_keys_df
    )


def _reject_by_replay(claims_df: DataFrame) -> DataFrame:
    # Hash collisions are harmless: they only cause two components to be replayed together.
    node_columns = {
        "node": xxhash64(_ENROLMENT_KEY),
        "seat_node": xxhash64(*ENROLMENT_NATURAL_KEY),
    }
    edges_df = claims_df.withColumns(node_columns)
    components_df = connected_components(
        edges_df.select(*node_columns).distinct().toDF("a", "b")
    )
    partitioned_df = (
        lookup(edges_df, components_df, "node")
        .drop(*node_columns)
        .repartition("component")
    )
    return partitioned_df.sortWithinPartitions("component", "seq").mapInArrow(
        _replay_claims, "seq bigint"
    )


def _find_rejected_claims(all_claims_df: DataFrame) -> DataFrame:
    claims_df, n_open = _contested_claims(all_claims_df)
    rejected_dfs, prev_n_open = [], 2 * n_open
    while 0 < 2 * n_open <= prev_n_open:
        prev_n_open = n_open
        # The first pass mostly identifies key holders; the second rejects conflicting claims.
        for _ in range(2):
            rejected_df, claims_df, n_open = _resolve_claims_once(claims_df)
            rejected_dfs.append(rejected_df)
    return union_all([*rejected_dfs, _reject_by_replay(claims_df)])


def _outcomes_in_row_order(
    sheet: DataFrame, stored: DataFrame, parents: ParentTables
) -> DataFrame:
    classified_df = materialize_compressed(
        classify_rows(ENROLMENTS, prepare_table_rows(ENROLMENTS, sheet), parents)
    )
    # Stored enrolments have a null source position, so they sort first.
    stored_keys_df = drop_null_keys(
        stored.select(_ENROLMENT_KEY, *ENROLMENT_NATURAL_KEY), ENROLMENT_NATURAL_KEY
    )
    claims_df = union_all([classified_df.where(has_outcome(ACCEPTED)), stored_keys_df])
    claims_df = with_sequence(claims_df, [*SOURCE_POSITION_COLUMNS, _ENROLMENT_KEY])
    rejected_df = _find_rejected_claims(
        claims_df.select(
            _ENROLMENT_KEY, *ENROLMENT_NATURAL_KEY, "src_file", "slice", "seq"
        )
    )
    violations_df = rejected_df.withColumn("refusal", lit(UQ))
    resolved_df = lookup_exceptions(
        claims_df.where("src_file IS NOT NULL"), violations_df, ["seq"]
    )
    resolved_df = resolved_df.withColumn("outcome", coalesce("refusal", "outcome"))
    outcomes_df = classified_df.where(~has_outcome(ACCEPTED)).unionByName(
        resolved_df.select(classified_df.columns)
    )
    keep_last = partial(keep_last_accepted, ENROLMENTS)
    return aggregate_by_key(
        outcomes_df, [_ENROLMENT_KEY], keep_last, keys_from=classified_df
    )


def load_in_row_order(sheet: DataFrame, target: Warehouse) -> DataFrame:
    """Load the sheet as a database enforcing constraints row by row would.

    A released natural key is immediately available to later rows. Returns the enrolments with the
    number of applied (`n_applied`) and rejected (`n_refused`) rows for each code.
    """
    load_enrolments(sheet, target, enrolment_rule=_outcomes_in_row_order)
    attempted_df = target[outcomes_table_name(ENROLMENTS)].where(
        has_outcome(ACCEPTED, UQ)
    )
    counts_df = attempted_df.groupBy(_ENROLMENT_KEY).agg(
        F.sum(when(has_outcome(ACCEPTED), col("n_others") + 1)).alias("n_applied"),
        count_if(has_outcome(UQ)).alias("n_refused"),
    )
    result_df = bucketed_join(
        target[ENROLMENTS.name], counts_df, [_ENROLMENT_KEY], "left"
    )
    return result_df.fillna(0, ["n_applied", "n_refused"])
