"""Set-based table constraint checks and the outcomes they assign to sheet rows.

Each row-level check adds a column with a comma-separated list of the violating columns, empty for
a valid row. `classify_errors` combines these into a single `outcome` and its `fault_columns`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, expr, lit, when

from rollbook.functions.cells import is_bad_integer, is_too_long
from rollbook.functions.sql import identifier, literal, literals
from rollbook.model import INTEGER, SOURCE_POSITION_COLUMNS, ColumnSpec
from rollbook.operators.buckets import aggregate_by_key
from rollbook.operators.columns import drop_null_keys, union_all
from rollbook.operators.joins import find_hot_keys, lookup
from rollbook.operators.membership import lookup_exceptions, split_by_bloom_filter
from rollbook.operators.sizing import is_large, is_broadcastable

ACCEPTED = "accepted"

# Outcomes for rows that are skipped but are not errors.
MISSING_KEY = "missing_key"
DUPLICATE = "duplicate"
SUPERSEDED = "superseded"
WITHHELD = "withheld"

# Error outcomes: invalid value, foreign key violation, unique violation, missing required value.
DATA = "data"
FK = "fk"
UQ = "uq"
OTHER = "other"
ERRORS = (DATA, FK, UQ, OTHER)


def has_outcome(*outcomes: str) -> Column:
    """Return a predicate that matches rows with any of the given outcomes."""
    return expr(f"outcome IN ({literals(outcomes)})")


def _name_if_violated(condition: str, name: str) -> Column:
    return expr(f"if({condition}, {literal(name)}, NULL)")


def check_not_null(
    df: DataFrame, column_names: Iterable[str], into: str = "null_columns"
) -> DataFrame:
    """Add a column listing which of the given columns are null."""
    violations = [
        _name_if_violated(f"{identifier(name)} IS NULL", name) for name in column_names
    ]
    return df.withColumn(into, concat_ws(",", *violations))


def check_types(
    df: DataFrame, columns: Iterable[ColumnSpec], into: str = "unfit_columns"
) -> DataFrame:
    """Add a column listing raw columns whose cleaned value is too long or not a 32-bit integer."""
    violations = []
    for column in columns:
        if column.limit:
            violations.append(when(is_too_long(column.name, column.limit), column.name))
        elif column.type == INTEGER:
            violations.append(when(is_bad_integer(column.name), column.name))
    return df.withColumn(into, concat_ws(",", *violations))


def _find_suspect_foreign_keys(
    df: DataFrame, keys: DataFrame, as_of: str | None
) -> DataFrame:
    """Return foreign key values unmatched for at least one row, with any marker from `keys`."""
    fk_col, marker_col = keys.columns
    fk_values = drop_null_keys(df, [fk_col])
    if as_of:
        fk_values = fk_values.groupBy(fk_col).agg(F.min(as_of).alias(as_of))
        is_late_sql = f"{marker_col} > {as_of}"
    else:
        fk_values = fk_values.select(fk_col).distinct()
        is_late_sql = "false"
    suspect_df = fk_values.join(keys, fk_col, "left").where(
        f"{marker_col} IS NULL OR {is_late_sql}"
    )
    return suspect_df.selectExpr(fk_col, marker_col, f"true AS _doubtful_{fk_col}")


def check_foreign_keys(
    df: DataFrame,
    parent_keys: Mapping[str, DataFrame],
    into: str = "orphan_columns",
    as_of: str | None = None,
) -> DataFrame:
    """Add a column listing the foreign keys whose non-null value is missing from the parent table.

    `parent_keys` maps each foreign key column to a DataFrame whose first column holds the parent's
    distinct keys. If `as_of` names a column on both sides, a parent key matches only rows whose
    `as_of` value is at or after its own.
    """
    parent_lookups = {}
    suspect_lookups = {}
    violations = []
    for fk_col, keys in parent_keys.items():
        marker_col = f"_found_{fk_col}"
        has_as_of = as_of in keys.columns
        marker_sql = as_of if has_as_of else "true"
        parent_lookups[fk_col] = keys.selectExpr(
            f"{keys.columns[0]} AS {fk_col}", f"{marker_sql} AS {marker_col}"
        )
        is_orphan_sql = (
            f"({marker_col} IS NULL OR {marker_col} > {as_of})"
            if has_as_of
            else f"{marker_col} IS NULL"
        )
        if not is_broadcastable(parent_lookups[fk_col]) and is_large(df):
            # Join only the distinct values to a large parent, then join back only the suspect ones.
            suspect_lookups[fk_col] = _find_suspect_foreign_keys(
                df, parent_lookups.pop(fk_col), as_of if has_as_of else None
            )
            is_orphan_sql = f"_doubtful_{fk_col} AND {is_orphan_sql}"
        violations.append(
            _name_if_violated(f"{fk_col} IS NOT NULL AND {is_orphan_sql}", fk_col)
        )

    shuffle_join_cols = [
        fk_col for fk_col, keys in parent_lookups.items() if not is_broadcastable(keys)
    ]
    hot_keys = dict(
        zip(
            shuffle_join_cols,
            find_hot_keys(df, [[fk_col] for fk_col in shuffle_join_cols]),
        )
    )
    joined = df
    for fk_col, keys in parent_lookups.items():
        joined = lookup(joined, keys, fk_col, hot=hot_keys.get(fk_col))
    for fk_col, suspect_df in suspect_lookups.items():
        joined = lookup_exceptions(joined, suspect_df, [fk_col], keys_from=df)
    return joined.select(*df.columns, concat_ws(",", *violations).alias(into))


def classify_errors(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Assign each row the outcome of its first failed check, or `ACCEPTED` if all checks pass.

    `checks` maps outcomes, in order of precedence, to the columns that the checks added.
    """
    when_clauses = {
        outcome: f"WHEN {identifier(check_col)} != '' THEN"
        for outcome, check_col in checks.items()
    }
    outcome_cases = " ".join(
        f"{when_clauses[outcome]} {literal(outcome)}" for outcome in checks
    )
    violation_cases = " ".join(
        f"{when_clauses[outcome]} sort_array(split({identifier(check_col)}, ','))"
        for outcome, check_col in checks.items()
    )
    return df.selectExpr(
        *(identifier(name) for name in df.columns if name not in checks.values()),
        f"CASE {outcome_cases} ELSE {literal(ACCEPTED)} END AS outcome",
        f"CASE {violation_cases} ELSE array() END AS fault_columns",
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate key values with their row counts."""
    counts = df.groupBy(key).agg(count("*").alias("n_rows"))
    return counts.where(col(key).isNull() | (col("n_rows") > 1))


def _find_conflicting_values(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    unique_cols: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Find incoming values of `unique_cols` used by more than one incoming or stored primary key.

    `earliest` is the key of the first incoming row with the value. `low` and `high` are the
    minimum and maximum stored keys with the value, or null if it is not stored.
    """
    group_cols = [*scope, *unique_cols]
    stored_values = drop_null_keys(stored, unique_cols).selectExpr(
        *unique_cols, f"{key} AS holder"
    )
    key_range_aggs = [expr("min(holder) AS low"), expr("max(holder) AS high")]
    incoming_values = incoming.select(group_cols)
    if scope:
        stored_values = lookup(
            incoming_values.distinct(),
            stored_values.groupBy(*unique_cols).agg(*key_range_aggs),
            unique_cols,
            "inner",
        )
        stored_values = stored_values.selectExpr(
            *group_cols, "explode(array(low, high)) AS holder"
        )
    elif is_broadcastable(incoming_values):
        # Broadcast a small batch so that a large stored table is scanned rather than shuffled.
        stored_values = stored_values.join(
            broadcast(incoming_values), group_cols, "semi"
        )
    elif is_large(stored_values):
        stored_values, _ = split_by_bloom_filter(
            stored_values, incoming_values, group_cols
        )

    def aggregate_conflicts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(group_cols)
            .agg(
                *key_range_aggs,
                expr("min(claim).key AS earliest"),
                expr("count(claim) AS n_claims"),
            )
            .where("n_claims > 1 OR low != earliest OR high != earliest")
            .drop("n_claims")
        )

    incoming_with_position = incoming.selectExpr(
        *group_cols,
        f"struct({', '.join(SOURCE_POSITION_COLUMNS)}, {key} AS key) AS claim",
    )
    return aggregate_by_key(
        union_all([incoming_with_position, stored_values]),
        group_cols,
        aggregate_conflicts,
    )


def check_unique(
    df: DataFrame,
    stored: DataFrame,
    key: str,
    unique_cols: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Reject accepted rows (one per key) whose `unique_cols` values belong to another key.

    Stored values stay reserved for their stored key throughout a load, even if that key is updated
    to new values. Other values are assigned to the earliest row. Values containing a null never
    conflict, and each `scope` is checked independently. A rejected row gets the outcome `uq`, the
    conflicting key as `holder`, and "stored" or "sheet" as `holder_source`. `df` is read twice, so
    materialize it first.
    """
    incoming = drop_null_keys(df.where(has_outcome(ACCEPTED)), unique_cols)
    conflicts = _find_conflicting_values(incoming, stored, key, unique_cols, scope)
    conflicting_key = expr(
        f"if(low != {key}, low, nullif(coalesce(high, earliest), {key}))"
    )
    is_rejected = col("holder").isNotNull()
    rejection_columns = {
        "outcome": when(is_rejected, UQ).otherwise(col("outcome")),
        "holder_source": when(is_rejected, expr("if(low IS NULL, 'sheet', 'stored')")),
    }
    join_fn = lookup_exceptions if is_large(df) else lookup
    return (
        join_fn(df, conflicts, [*scope, *unique_cols])
        .withColumn("holder", when(has_outcome(ACCEPTED), conflicting_key))
        .withColumns(rejection_columns)
        .select(*df.columns, "holder", "holder_source")
    )


def quarantine_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified rows into (accepted, rejected); skipped rows are in neither."""
    return df.where(has_outcome(ACCEPTED)), df.where(has_outcome(*ERRORS))


def mark_withheld(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Mark accepted rows as withheld, optionally only those that match `condition`."""
    should_withhold = (
        has_outcome(ACCEPTED)
        if condition is None
        else has_outcome(ACCEPTED) & condition
    )
    return df.withColumn(
        "outcome", when(should_withhold, WITHHELD).otherwise(col("outcome"))
    )


def withhold_failed_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Withhold the accepted rows of every group that has a rejected row; `df` is read twice."""
    failed_groups = (
        df.where(has_outcome(*ERRORS))
        .select(*group_cols, lit(True).alias("_failed"))
        .distinct()
    )
    return mark_withheld(lookup(df, failed_groups, group_cols), col("_failed")).select(
        df.columns
    )
