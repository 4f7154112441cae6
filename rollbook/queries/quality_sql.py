"""DuckDB SQL for the results of `quality`."""

from rollbook.model import (
    DATE,
    ENROLMENT_SHEET,
    INSTITUTIONS,
    SHEETS,
    STRUCTURE_SHEET,
    STUDENT_DETAIL_COLUMNS,
    STUDENTS,
    TABLES,
    TEXT,
    TableSpec,
)
from rollbook.queries.rules_sql import (
    ERROR_OUTCOMES,
    MISSING_MARKERS_SQL,
    SEAT_COLUMNS,
    ancestor_joins,
    enrolment_import_ctes,
    outcomes_ctes,
    build_query,
    structure_import_ctes,
    table_load_ctes,
    trim_expr,
    cast_expr,
    union_all,
)

_CELLS = [
    (sheet, *target) for sheet in SHEETS.values() for target in sheet.targets.items()
]
_FIRST_POSITION_COLUMNS = """first(src_file ORDER BY src_file, src_row) AS src_file,
    first(src_row ORDER BY src_file, src_row) AS src_row"""


def _row_counts_query(table: TableSpec) -> str:
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in (table.key, *table.needed)
    )
    has_null_key = (
        f"NOT ({is_complete})" if table.last_row_wins else f"{table.key} IS NULL"
    )
    return f"""SELECT '{table.name}' AS entity, count(*) AS sheet_rows,
        count(*) FILTER ({has_null_key}) AS null_key_rows,
        count(*) FILTER ({is_complete} AND (place = 1 OR {table.last_row_wins})) AS candidate_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY {table.key} ORDER BY src_file, src_row) AS place
        FROM {table.name}_rows)"""


ROW_COUNTS = build_query(union_all(map(_row_counts_query, TABLES.values())))

PROFILE_SHEET_COLUMNS = union_all(
    f"""SELECT '{sheet.raw_table}' AS sheet, '{sheet.raw_name(source_col)}' AS column_name,
        count(*) FILTER (raw IS NULL) AS n_null, count(*) FILTER (marker) AS n_marker,
        count(*) FILTER (NOT marker AND bare = '') AS n_blank,
        count(*) FILTER (NOT marker AND bare NOT IN ('', raw)) AS n_padded,
        count(*) FILTER (NOT marker AND bare = raw) AS n_plain,
        CAST(max(length(bare)) FILTER (NOT marker) AS INTEGER) AS max_length
    FROM (SELECT {sheet.raw_name(source_col)} AS raw, raw IN ({MISSING_MARKERS_SQL}) AS marker,
        {trim_expr("raw")} AS bare FROM {sheet.raw_table})"""
    for sheet, source_col, _ in _CELLS
)

UNREADABLE_VALUES = build_query(
    union_all(
        f"""SELECT '{source_col}' AS column_name, {source_col} AS cell_value,
            '{"date" if column.type == DATE else "integer"}' AS kind, count(*) AS n_rows,
            {_FIRST_POSITION_COLUMNS}
        FROM {sheet.kind}_sheet WHERE {source_col} IS NOT NULL AND {cast_expr(column)} IS NULL
        GROUP BY {source_col}"""
        for sheet, source_col, column in _CELLS
        if column.type != TEXT
    )
)

DIAGNOSE_OVERFLOW = build_query(
    union_all(
        f"""SELECT '{sheet.raw_table}' AS sheet, src_file, src_row,
            '{sheet.raw_name(source_col)}' AS column_name, length({source_col})::INTEGER AS actual_length,
            {column.limit} AS max_length
        FROM {sheet.kind}_sheet WHERE length({source_col}) > {column.limit}"""
        for sheet, source_col, column in _CELLS
        if column.limit
    )
)

# Exact baselines used to validate the three approximate queries.
EXACT_HEADCOUNTS = build_query(
    """SELECT annee_universitaire, niveau, count(*) AS n_rows,
        count(DISTINCT code_etudiant) AS students
    FROM enrolments_sheet
    WHERE code_etudiant IS NOT NULL AND annee_universitaire IS NOT NULL AND niveau IS NOT NULL
    GROUP BY CUBE (annee_universitaire, niveau)"""
)
EXACT_VALUE_COUNTS = build_query(
    union_all(
        f"""SELECT '{ENROLMENT_SHEET.raw_name(source_col)}' AS column_name, {source_col} AS cell_value,
            count(*) AS n_rows
        FROM enrolments_sheet WHERE {source_col} IS NOT NULL GROUP BY {source_col}"""
        for source_col in ENROLMENT_SHEET.cells
    )
)

REPEATED_KEYS = build_query(
    union_all(
        f"""SELECT '{name}' AS entity, {table.key} AS record_key, count(*) AS n_rows,
            count(DISTINCT [{", ".join(table.fed_names)}]) AS n_versions,
            count(DISTINCT src_file) AS n_files
        FROM {name}_rows WHERE {table.key} IS NOT NULL GROUP BY {table.key} HAVING n_rows > 1"""
        for name, table in TABLES.items()
    )
)

MISSING_PARENTS = build_query(
    union_all(
        f"""SELECT '{parent}' AS parent_table, {key} AS parent_key, count(*) AS n_rows,
            {_FIRST_POSITION_COLUMNS},
            EXISTS (SELECT 1 FROM {parent}_rows p WHERE p.{key} = r.{key}) AS in_parent_sheet
        FROM {child}_rows r ANTI JOIN {parent} USING ({key})
        WHERE {key} IS NOT NULL GROUP BY r.{key}"""
        for child, parent, key in (
            ("composantes", "institutions", "id_institution"),
            ("inscriptions", "parcours", "id_parcours"),
        )
    )
)


def _stored_only_rows_query(table: TableSpec) -> str:
    child_count_exprs = [
        f"(SELECT count(*) FROM {child.name} c WHERE c.{fk.name} = s.{table.key})"
        for child in TABLES.values()
        for fk in child.links
        if fk.parent == table.name
    ]
    return f"""SELECT '{table.name}' AS entity, s.{table.key} AS record_key,
        {" + ".join(["0::BIGINT", *child_count_exprs])} AS n_children
    FROM {table.name} s ANTI JOIN {table.name}_rows USING ({table.key})"""


STORED_ROWS_NOT_IN_SHEETS = build_query(
    union_all(map(_stored_only_rows_query, TABLES.values()))
)


def _audit_queries(table: TableSpec, state: str, suffix: str) -> list[str]:
    key, unique_cols = table.key, table.unique
    checks = [("pk", key, f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1")]
    checks += [("not_null", name, f"{name} IS NULL") for name in table.not_null]
    for fk in table.links:
        parent_query = (
            f"FROM {fk.parent}{suffix} p WHERE p.{TABLES[fk.parent].key} = r.{fk.name}"
        )
        checks.append(
            ("fk", fk.name, f"r.{fk.name} IS NOT NULL AND NOT EXISTS ({parent_query})")
        )
    if unique_cols:
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in unique_cols)
        is_duplicate = f"count(*) OVER (PARTITION BY {', '.join(unique_cols)}) > 1"
        checks.append(
            (
                "uq",
                "tuple" if unique_cols[1:] else unique_cols[0],
                f"{is_complete} AND {is_duplicate}",
            )
        )
    return [
        f"""SELECT '{state}' AS state, '{table.name}' AS table_name, '{kind}' AS kind,
            '{column}' AS column_name, count(*) AS rows_checked, count(*) FILTER (bad) AS violations
        FROM (SELECT {is_violation} AS bad FROM {table.name}{suffix} r)"""
        for kind, column, is_violation in checks
    ]


AUDIT_CONSTRAINTS = build_query(
    union_all(
        query
        for table in TABLES.values()
        for query in _audit_queries(table, "stored", "")
        + _audit_queries(table, "sheets", "_rows")
    )
)

STUDENT_VALUE_CONFLICTS = build_query(
    "cells AS ("
    + union_all(
        f"""SELECT code_etudiant, '{column.name}' AS column_name, src_file, src_row,
            CAST({cast_expr(column)} AS VARCHAR) AS cell
        FROM etudiants_rows WHERE code_etudiant IS NOT NULL"""
        for column in STUDENT_DETAIL_COLUMNS
    )
    + ")",
    """ends AS (
        SELECT code_etudiant, column_name, count(DISTINCT cell) AS n_values,
            min({file: src_file, line: src_row, cell: cell}) AS kept,
            max({file: src_file, line: src_row, cell: cell}) FILTER (cell IS NOT NULL) AS latest
        FROM cells GROUP BY ALL)""",
    """SELECT code_etudiant, column_name, kept.cell AS kept_value, latest.cell AS latest_value,
        latest.file AS src_file, latest.line AS src_row, n_values
    FROM ends WHERE n_values > 0 AND latest.cell IS DISTINCT FROM kept.cell""",
)

STRUCTURE_PARENT_CONFLICTS = build_query(
    union_all(
        f"""SELECT '{child}' AS child_column, '{parent}' AS parent_column, {child} AS child_key,
            {parent} AS parent_key, count(*) AS n_rows, min(place) = 1 AS is_kept
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {child} ORDER BY src_file, src_row) AS place
            FROM structure_sheet WHERE {child} IS NOT NULL
            QUALIFY count(DISTINCT {parent}) OVER (PARTITION BY {child}) > 1)
        WHERE {parent} IS NOT NULL GROUP BY {child}, {parent}"""
        for child, parent in (
            ("composante", "institution_id"),
            ("id_mention", "composante"),
            ("id_mention", "domaine"),
            ("id_parcours", "id_mention"),
        )
    )
)

ENROLMENT_VERSIONS = build_query(
    f"""marked AS (
        SELECT *, [{SEAT_COLUMNS}, formation] IS DISTINCT FROM lag([{SEAT_COLUMNS}, formation])
            OVER (PARTITION BY code_inscription ORDER BY src_file, src_row) AS is_new
        FROM inscriptions_rows WHERE list_count([code_inscription, {SEAT_COLUMNS}]) = 5)""",
    """numbered AS (
        SELECT *, CAST(count(*) FILTER (is_new)
            OVER (PARTITION BY code_inscription ORDER BY src_file, src_row) AS INTEGER) AS version
        FROM marked)""",
    f"""SELECT code_inscription, {SEAT_COLUMNS}, formation, version, {_FIRST_POSITION_COLUMNS}, count(*) AS n_rows,
        version = max(version) OVER (PARTITION BY code_inscription) AS is_last
    FROM numbered GROUP BY code_inscription, {SEAT_COLUMNS}, formation, version""",
)

_FILE_ATOMIC_OUTCOME = f"""if(outcome = 'accepted'
    AND bool_or(outcome IN {ERROR_OUTCOMES}) OVER (PARTITION BY src_file), 'withheld', outcome)"""

GATE_INSTITUTION_FILES = build_query(
    outcomes_ctes("file", INSTITUTIONS, scope="src_file"),
    f"""SELECT src_file, src_row, id_institution AS institution_id, {_FILE_ATOMIC_OUTCOME} AS outcome
    FROM file_institutions_outcomes""",
)

_UNCHECKED_PARENTS = {table.name: None for table in STRUCTURE_SHEET.tables}
GATE_STRUCTURE_FILES = build_query(
    *(
        outcomes_ctes(
            "file",
            table,
            _UNCHECKED_PARENTS | {table.name: table.name},
            scope="src_file",
        )
        for table in STRUCTURE_SHEET.tables
    ),
    "labelled AS ("
    + union_all(
        f"SELECT src_file, '{name}' AS entity, outcome FROM file_{name}_outcomes"
        for name in _UNCHECKED_PARENTS
    )
    + ")",
    f"""SELECT src_file, entity, gated AS outcome, count(*) AS n
    FROM (SELECT *, {_FILE_ATOMIC_OUTCOME} AS gated FROM labelled) GROUP BY ALL""",
)

_CLASSIFIED_CTE = """classified AS (
    SELECT src_file, src_row, a.outcome AS year_outcome, e.outcome AS student_outcome,
        i.outcome AS enrolment_outcome,
        list_sort(CASE i.outcome WHEN 'missing_key' THEN i.absent WHEN 'data' THEN i.unfit
            WHEN 'fk' THEN i.orphans ELSE [] END) AS fault_columns
    FROM new_inscriptions_outcomes i
    JOIN new_etudiants_outcomes e USING (src_file, src_row)
    JOIN new_annees_universitaires_outcomes a USING (src_file, src_row))"""

CLASSIFY_ENROLMENT_ROWS = build_query(
    enrolment_import_ctes("new"), _CLASSIFIED_CTE, "SELECT * FROM classified"
)

ERROR_SUMMARY = build_query(
    enrolment_import_ctes("new"),
    _CLASSIFIED_CTE,
    """SELECT src_file, count(*) AS sheet_rows,
        count(*) FILTER (student_outcome = 'data') AS student_errors,
        count(*) FILTER (enrolment_outcome = 'accepted') AS accepted,
        count(*) FILTER (enrolment_outcome = 'fk') AS errors_fk,
        count(*) FILTER (enrolment_outcome = 'uq') AS errors_uq,
        count(*) FILTER (enrolment_outcome = 'data') AS errors_data,
        count(*) FILTER (enrolment_outcome = 'other') AS errors_other,
        count(*) FILTER (enrolment_outcome IN ('missing_key', 'superseded')) AS skipped
    FROM classified GROUP BY ROLLUP (src_file)""",
)

UNIQUE_CONFLICTS = build_query(
    enrolment_import_ctes("new"),
    f"seated AS (SELECT *, [{SEAT_COLUMNS}] AS seat FROM new_inscriptions_outcomes)",
    f"""SELECT code_inscription, {SEAT_COLUMNS}, src_file, src_row, holder AS holder_code,
        if(is_held, 'stored', 'sheet') AS holder_source,
        EXISTS (SELECT 1 FROM seated m WHERE m.outcome = 'accepted'
            AND m.code_inscription = r.holder AND m.seat <> r.seat) AS holder_moved
    FROM seated r WHERE outcome = 'uq'""",
)

STUDENT_CHANGE_SET = build_query(
    table_load_ctes("new", STUDENTS),
    union_all(
        f"""SELECT code_etudiant, '{name}' AS column_name, CAST(s.{name} AS VARCHAR) AS old_value,
            CAST(n.{name} AS VARCHAR) AS new_value,
            CASE WHEN s.{name} IS NULL THEN 'filled' WHEN n.{name} IS NULL THEN 'erased'
                ELSE 'replaced' END AS change
        FROM etudiants s JOIN new_etudiants n USING (code_etudiant)
        WHERE s.{name} IS DISTINCT FROM n.{name}"""
        for name in STUDENTS.names[1:]
    ),
)

ENROLMENT_CHANGE_SET = build_query(
    enrolment_import_ctes("new"),
    """SELECT if(code_inscription IN (SELECT code_inscription FROM inscriptions),
        'update_after', 'insert') AS change, *
    FROM (FROM new_inscriptions EXCEPT FROM inscriptions)
    UNION ALL SELECT 'update_before', * FROM (FROM inscriptions EXCEPT FROM new_inscriptions)""",
)

FIND_RESENT_FILES = build_query(
    f"""contents AS (
        SELECT src_file, [{", ".join(ENROLMENT_SHEET.cells)}] AS content,
            (min(received_at) OVER (PARTITION BY src_file), src_file) AS arrival
        FROM enrolments_sheet)""",
    """marked AS (
        SELECT src_file, arrival, dense_rank() OVER (ORDER BY content) AS number,
            arrival > min(arrival) OVER (PARTITION BY content) AS is_seen
        FROM contents)""",
    """files AS (
        SELECT src_file, arrival, count(*) AS n_rows, count(DISTINCT number) AS n_distinct,
            count(DISTINCT number) FILTER (is_seen) AS n_seen,
            list_sort(list(DISTINCT number)) AS numbers
        FROM marked GROUP BY ALL)""",
    """SELECT src_file, n_rows, n_distinct, n_seen,
        nullif(first(src_file) OVER (PARTITION BY numbers ORDER BY arrival), src_file) AS copy_of
    FROM files""",
)

STRUCTURE_CHANGE_IMPACT = build_query(
    structure_import_ctes("new"),
    "new_inscriptions AS (FROM inscriptions), new_etudiants AS (FROM etudiants)",
    "new_annees_universitaires AS (FROM annees_universitaires)",
    *(
        f"""{side}_links AS (
            SELECT i.code_inscription, i.code_etudiant, i.annee_universitaire,
                unnest(['id_mention', 'domaine_code', 'composante_code', 'id_institution'])
                    AS column_name,
                unnest([p.mention_id, m.domaine_code, m.composante_code, c.id_institution])
                    AS {side}_key
            FROM {ancestor_joins(prefix)})"""
        for side, prefix in (("old", ""), ("new", "new_"))
    ),
    """SELECT o.annee_universitaire, column_name, old_key, new_key, count(*) AS enrolments,
        count(DISTINCT o.code_etudiant) AS students
    FROM old_links o JOIN new_links USING (code_inscription, column_name)
    WHERE old_key IS DISTINCT FROM new_key GROUP BY ALL""",
)
