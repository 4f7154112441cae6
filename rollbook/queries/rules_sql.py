"""Reference implementation of the cleaning and loading rules as DuckDB CTEs.

Only the declared names and limits are shared with the Spark code. Spark uses aggregations and joins
designed to scale, whereas these CTEs classify every row with simple windows and subqueries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from rollbook.functions.cells import MISSING_MARKERS
from rollbook.model import (
    DATE,
    ENROLMENT_SHEET,
    INSTITUTIONS,
    INTEGER,
    SHEETS,
    STRUCTURE_SHEET,
    TABLES,
    ColumnSpec,
    SheetSpec,
    TableSpec,
)

MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
ERROR_OUTCOMES = "('data', 'fk', 'uq', 'other')"
SEAT_COLUMNS = "code_etudiant, annee_universitaire, id_parcours, niveau"
START_YEAR = (
    "CASE WHEN regexp_matches(annee_universitaire, '^[0-9]{4}') "
    "THEN CAST(left(annee_universitaire, 4) AS INTEGER) END"
)

_WHITESPACE_PATTERN = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def trim_expr(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_expr(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ({MISSING_MARKERS_SQL}) THEN {trim_expr(cell)} END"


def as_integer(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN TRY_CAST(split_part({text}, '.', 1) AS INTEGER) END"
    )


def as_date(text: str) -> str:
    """Build an expression that parses `text` with the first format that yields a valid date.

    In the SQL, `t` is the text without its time suffix and `p` is the list of its numeric parts.
    """
    digits, year = "[0-9]{1,2}", "([0-9]{2}|[0-9]{4})"
    full_year = (
        "p[3] + if(regexp_matches(t, '[0-9]{4}$'), 0, if(p[3] >= 69, 1900, 2000))"
    )
    formats = {
        "|".join(
            f"{digits}[{sep}]{digits}[{sep}]{year}" for sep in "/-."
        ): f"{full_year}, p[2], p[1]",
        f"[0-9]{{4}}-{digits}-{digits}": "p[1], p[2], p[3]",
        f"{digits}/{digits}/{year}": f"{full_year}, p[1], p[2]",
    }
    candidates = ", ".join(
        f"CASE WHEN regexp_full_match(t, '{pattern}') THEN TRY(make_date({parts})) END"
        for pattern, parts in formats.items()
    )
    time_suffix = f"[ T]{digits}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?$"
    numeric_parts = "TRY_CAST(regexp_split_to_array(t, '[/.-]') AS BIGINT[])"
    date_expr = f"[coalesce({candidates}) FOR p IN [{numeric_parts}]][1]"
    parsed = f"[{date_expr} FOR t IN [regexp_replace({text}, '{time_suffix}', '')]]"
    return (
        f"[d FOR d IN {parsed} IF d BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'][1]"
    )


def cast_expr(column: ColumnSpec, text: str | None = None) -> str:
    return {DATE: as_date, INTEGER: as_integer}.get(column.type, str)(
        text or column.name
    )


def is_invalid_expr(column: ColumnSpec) -> str:
    if column.type == INTEGER:
        return f"({column.name} IS NOT NULL AND {as_integer(column.name)} IS NULL)"
    return f"length({column.name}) > {column.limit}" if column.limit else "false"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an expression that lists the names whose condition is true."""
    names = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"[name FOR name IN [{names}]::VARCHAR[] IF name IS NOT NULL]"


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def _cleaned_sheet_cte(sheet: SheetSpec) -> str:
    cells = ", ".join(
        f"{clean_expr(sheet.raw_name(cell))} AS {cell}" for cell in sheet.cells
    )
    received_at = "received_at, " if sheet == ENROLMENT_SHEET else ""
    columns = f"src_file, src_row, {received_at}{cells}"
    return f"{sheet.kind}_sheet AS (SELECT {columns} FROM {sheet.raw_table})"


def _entity_rows_cte(table: TableSpec) -> str:
    cells = ", ".join(f"{column.cell} AS {column.name}" for column in table.fed)
    return f"{table.name}_rows AS (SELECT src_file, src_row, {cells} FROM {table.sheet.kind}_sheet)"


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT, all of which can read `<kind>_sheet` and `<table>_rows`."""
    *ctes, select = parts
    base_ctes = [
        *map(_cleaned_sheet_cte, SHEETS.values()),
        *map(_entity_rows_cte, TABLES.values()),
    ]
    return "WITH " + ",\n".join(base_ctes + ctes) + "\n" + select


def outcomes_ctes(
    run: str,
    table: TableSpec,
    state: Mapping[str, str | None] | None = None,
    rows: str | None = None,
    scope: str = "1",
) -> str:
    """Build the CTEs ending in `<run>_<table>_outcomes`, which holds every row with its outcome.

    `state` overrides the relation each table is read from, by default its own name. Mapping a
    parent table to None skips the foreign key checks against it.
    """
    state = {name: name for name in TABLES} | dict(state or {})
    name, key = f"{run}_{table.name}", table.key
    foreign_keys = [
        (fk.name, TABLES[fk.parent]) for fk in table.links if state[fk.parent]
    ]
    validations = {
        "absent": {column: f"{column} IS NULL" for column in (key, *table.needed)},
        "unfit": {column.name: is_invalid_expr(column) for column in table.fed},
        "empty": {column: f"{column} IS NULL" for column in table.not_null},
        "orphans": {
            fk: f"r.{fk} IS NOT NULL AND r.{fk} NOT IN (SELECT {parent.key} FROM {state[parent.name]})"
            for fk, parent in foreign_keys
        },
    }
    row_number = (
        f"row_number() OVER (PARTITION BY {scope}, {key} ORDER BY src_file, src_row)"
    )
    latest_first_window = (
        f"PARTITION BY {scope}, {key}, fault ORDER BY src_file DESC, src_row DESC"
    )
    unique_key = table.unique or (key,)
    stored_matches = f"FROM {state[table.name]} s WHERE {' AND '.join(f's.{c} = r.{c}' for c in unique_key)}"
    unique_key_window = f"PARTITION BY {scope}, {', '.join(unique_key)}, loss ORDER BY src_file, src_row"
    return f"""
{name}_checked AS (
    SELECT *, {", ".join(f"{names_where(checks)} AS {alias}" for alias, checks in validations.items())}
    FROM {rows or table.name + "_rows"} r),
{name}_alone AS (
    SELECT *, CASE WHEN {key} IS NULL THEN 'missing_key'
        WHEN {not table.last_row_wins} AND {row_number} > 1 THEN 'duplicate'
        WHEN absent <> [] THEN 'missing_key' WHEN unfit <> [] THEN 'data'
        WHEN empty <> [] THEN 'other' WHEN orphans <> [] THEN 'fk' END AS fault
    FROM {name}_checked),
{name}_offers AS (
    SELECT *, coalesce(fault, if(row_number() OVER ({latest_first_window}) > 1, 'superseded', NULL)) AS loss
    FROM {name}_alone),
{name}_held AS (
    SELECT *, EXISTS (SELECT 1 {stored_matches}) AS is_held,
        (SELECT min(s.{key}) {stored_matches} AND s.{key} <> r.{key}) AS stored_holder,
        nullif(first_value({key}) OVER ({unique_key_window}), {key}) AS earlier_holder
    FROM {name}_offers r),
{name}_outcomes AS (
    SELECT *, if(is_held, stored_holder, earlier_holder) AS holder,
        coalesce(loss, if(holder IS NULL, 'accepted', 'uq')) AS outcome
    FROM {name}_held)"""


def _upsert_ctes(
    run: str, table: TableSpec, stored_table: str, is_withheld: str
) -> str:
    name, key = f"{run}_{table.name}", table.key
    typed_columns = ", ".join(
        f"{cast_expr(column)} AS {column.name}" for column in table.fed
    )
    merged_columns = ", ".join(
        (
            f"if(n.{key} IS NULL, s.{c.name}, n.{c.name}) AS {c.name}"
            if c.cell
            else f"s.{c.name}"
        )
        for c in table.columns
    )
    return f"""
{name}_log AS (
    SELECT '{table.name}' AS entity, {key} AS record_key, src_file, src_row,
        if(outcome = 'accepted' AND ({is_withheld}), 'withheld', outcome) AS outcome
    FROM {name}_outcomes),
{name} AS (
    SELECT {merged_columns} FROM {stored_table} s FULL JOIN (
        SELECT {typed_columns} FROM {name}_outcomes WHERE outcome = 'accepted' AND NOT ({is_withheld})
    ) n ON s.{key} = n.{key})"""


def _has_errors(run: str, tables: Iterable[TableSpec]) -> str:
    checks = (
        f"SELECT 1 FROM {run}_{t.name}_outcomes WHERE outcome IN {ERROR_OUTCOMES}"
        for t in tables
    )
    return " OR ".join(f"EXISTS ({check})" for check in checks)


def table_load_ctes(
    run: str,
    table: TableSpec,
    state: Mapping[str, str] | None = None,
    rows: str | None = None,
) -> str:
    """Extend `outcomes_ctes` with the upserted `<run>_<table>` and its log `<run>_<table>_log`."""
    stored_table = (state or {}).get(table.name, table.name)
    is_withheld = _has_errors(run, [table]) if table == INSTITUTIONS else "false"
    return f"{outcomes_ctes(run, table, state, rows)},{_upsert_ctes(run, table, stored_table, is_withheld)}"


def structure_import_ctes(run: str, state: Mapping[str, str] | None = None) -> str:
    """Build the load CTEs for the five structure tables and their log `<run>_structure_log`."""
    state, tables = dict(state or {}), STRUCTURE_SHEET.tables
    parents = {"institutions": f"{run}_institutions"} | {
        table.name: None for table in tables
    }
    is_withheld = _has_errors(run, [INSTITUTIONS, *tables])
    ctes = [table_load_ctes(run, INSTITUTIONS, state)]
    ctes += [
        outcomes_ctes(run, t, parents | {t.name: state.get(t.name, t.name)})
        for t in tables
    ]
    ctes += [
        _upsert_ctes(run, t, state.get(t.name, t.name), is_withheld) for t in tables
    ]
    institutions_failed = _has_errors(run, [INSTITUTIONS])
    logs = [
        f"FROM {run}_{table.name}_log WHERE NOT {institutions_failed}"
        for table in tables
    ]
    log = union_all([f"FROM {run}_institutions_log", *logs])
    return ",".join([*ctes, f"\n{run}_structure_log AS ({log})"])


def enrolment_import_ctes(
    run: str, state: Mapping[str, str] | None = None, where: str = "true"
) -> str:
    """Build the load CTEs for years, students and enrolments and their log `<run>_enrolment_log`."""
    state, ctes = dict(state or {}), []
    for table in ENROLMENT_SHEET.tables:
        ctes.append(
            table_load_ctes(
                run, table, state, f"(FROM {table.name}_rows WHERE {where})"
            )
        )
        state[table.name] = f"{run}_{table.name}"
    log = union_all(f"FROM {run}_{table.name}_log" for table in ENROLMENT_SHEET.tables)
    return ",".join([*ctes, f"\n{run}_enrolment_log AS ({log})"])


def full_import_ctes(run: str, state: Mapping[str, str] | None = None) -> str:
    """Build the CTEs for the structure import, the enrolment import and their log `<run>_log`."""
    enrolment_ctes = enrolment_import_ctes(
        run, dict(state or {}) | {"parcours": f"{run}_parcours"}
    )
    log = f"{run}_log AS (FROM {run}_structure_log UNION ALL FROM {run}_enrolment_log)"
    return f"{structure_import_ctes(run, state)},{enrolment_ctes},\n{log}"


def state_after_import(run: str) -> dict[str, str]:
    """Map each table name to the CTE that holds its contents after a full import."""
    return {name: f"{run}_{name}" for name in TABLES}


def ancestor_joins(prefix: str = "") -> str:
    """Left-join enrolments `i` to student `e`, year `a`, track `p`, subject `m` and its ancestors."""
    return f"""{prefix}inscriptions i
LEFT JOIN {prefix}etudiants e ON e.code_etudiant = i.code_etudiant
LEFT JOIN {prefix}annees_universitaires a ON a.annee = i.annee_universitaire
LEFT JOIN {prefix}parcours p ON p.id_parcours = i.id_parcours
LEFT JOIN {prefix}mentions m ON m.id_mention = p.mention_id
LEFT JOIN {prefix}domaines d ON d.code = m.domaine_code
LEFT JOIN {prefix}composantes c ON c.code = m.composante_code
LEFT JOIN {prefix}institutions u ON u.id_institution = c.id_institution"""


def prepared_sheet_query(sheet: SheetSpec, keep: str = "src_file, src_row") -> str:
    """Build a query that cleans a sheet's cells and casts them to their target types."""
    targets = sheet.targets
    cells = ", ".join(
        f"{cast_expr(column, f's.{cell}')} AS {cell}"
        for cell, column in targets.items()
    )
    is_invalid = " OR ".join(
        is_invalid_expr(column) for column in targets.values() if column.type == INTEGER
    )
    return build_query(
        f"SELECT {keep}, {cells}, {is_invalid} AS has_bad_integer FROM {sheet.kind}_sheet s"
    )
