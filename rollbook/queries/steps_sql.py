"""DuckDB reference queries for the results of `steps`."""

from rollbook.model import (
    ENROLMENT_SHEET,
    ENROLMENTS,
    STRUCTURE_SHEET,
    STUDENTS,
    TABLES,
)
from rollbook.queries.rules_sql import (
    ERROR_OUTCOMES,
    MISSING_MARKERS_SQL,
    SEAT_COLUMNS,
    as_date,
    as_integer,
    enrolment_import_ctes,
    outcomes_ctes,
    prepared_sheet_query,
    build_query,
    structure_import_ctes,
    trim_expr,
    union_all,
    full_import_ctes,
)

_COMPLETE_ROWS_CTE = f"complete AS (FROM inscriptions_rows WHERE list_count([code_inscription, {SEAT_COLUMNS}]) = 5)"
_LAST_ROWS_CTE = """last_rows AS (
    SELECT code_inscription, * EXCLUDE (code_inscription),
        count(*) OVER (PARTITION BY code_inscription) - 1 AS n_others
    FROM complete QUALIFY 1 =
        row_number() OVER (PARTITION BY code_inscription ORDER BY src_file DESC, src_row DESC))"""


def _sizes(prefix: str) -> str:
    return union_all(
        f"SELECT '{name}' AS table_name, count(*) AS table_rows FROM {prefix}{name}"
        for name in TABLES
    )


APPLY_ALIASES = """
SELECT src_file, src_row, code_inscription, code_etudiant, annee_universitaire,
    id_parcours_caractere AS id_parcours, niveau, formation
FROM raw_enrolments
"""

NORMALIZE_MISSING = (
    "SELECT src_file, src_row, "
    + ", ".join(
        f"if({c} IN ({MISSING_MARKERS_SQL}), NULL, {c}) AS {c}"
        for c in STRUCTURE_SHEET.cells
    )
    + " FROM raw_structure"
)

PROJECT_ENTITY = """
SELECT src_file, src_row, id_mention, mention AS code_mention, label_mention AS label,
    composante AS composante_code, domaine AS domaine_code
FROM raw_structure
"""

DROP_NULL_KEYS = build_query(_COMPLETE_ROWS_CTE, "SELECT * FROM complete")

CLEAN_TEXT = f"""
SELECT src_file, src_row, {trim_expr("nom")} AS nom, {trim_expr("prenoms")} AS prenoms,
    {trim_expr("adresse")} AS adresse
FROM raw_enrolments
"""

CLEAN_KEY = f"""
SELECT {trim_expr("code_etudiant")} AS record_key, count(DISTINCT code_etudiant) AS n_spellings
FROM raw_enrolments GROUP BY ALL HAVING n_spellings > 1
"""

PARSE_DATE_DAYFIRST = build_query(
    union_all(
        f"""SELECT '{cell}' AS column_name, *, {as_date("cell_value")} AS read_as
        FROM (SELECT {cell} AS cell_value, count(*) AS n_rows FROM enrolments_sheet GROUP BY ALL)"""
        for cell in ("naissance_date", "cin_date")
    )
)

TO_NULLABLE_INT = build_query(
    f"""SELECT 'bacc_annee' AS column_name, *, {as_integer("cell_value")} AS read_as
    FROM (SELECT bacc_annee AS cell_value, count(*) AS n_rows FROM enrolments_sheet GROUP BY ALL)"""
)

DEDUP_FIRST = build_query(
    """SELECT code_etudiant, * EXCLUDE (code_etudiant),
        count(*) OVER (PARTITION BY code_etudiant) - 1 AS n_others
    FROM etudiants_rows WHERE code_etudiant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_etudiant ORDER BY src_file, src_row) = 1"""
)

DEDUP_LAST = build_query(_COMPLETE_ROWS_CTE, _LAST_ROWS_CTE, "SELECT * FROM last_rows")

DISTINCT_VALUES = build_query(
    "SELECT DISTINCT annee FROM annees_universitaires_rows WHERE annee IS NOT NULL"
)

CHECK_NOT_NULL = build_query(
    outcomes_ctes("new", ENROLMENTS),
    """SELECT src_file, src_row, coalesce(array_to_string(absent, ','), '') AS null_columns
    FROM new_inscriptions_checked""",
)

CHECK_TYPES = build_query(
    outcomes_ctes("new", STUDENTS),
    """SELECT src_file, src_row, coalesce(array_to_string(unfit, ','), '') AS unfit_columns
    FROM new_etudiants_checked""",
)

CHECK_PRIMARY_KEY = build_query(
    """SELECT code_inscription, count(*) AS n_rows FROM inscriptions_rows
    GROUP BY code_inscription HAVING code_inscription IS NULL OR n_rows > 1"""
)

CHECK_FOREIGN_KEY = build_query(
    outcomes_ctes("new", ENROLMENTS),
    """SELECT src_file, src_row, coalesce(array_to_string(orphans, ','), '') AS orphan_columns
    FROM new_inscriptions_checked""",
)

CHECK_UNIQUE = build_query(
    _COMPLETE_ROWS_CTE,
    _LAST_ROWS_CTE,
    f"holders AS (SELECT {SEAT_COLUMNS}, list(code_inscription) AS codes FROM inscriptions GROUP BY ALL)",
    f"""sourced AS (
        SELECT *, CASE WHEN codes <> [code_inscription] THEN 'stored' WHEN codes IS NULL
            AND row_number() OVER (PARTITION BY {SEAT_COLUMNS} ORDER BY src_file, src_row) > 1 THEN 'sheet'
            END AS holder_source
        FROM last_rows LEFT JOIN holders USING ({SEAT_COLUMNS}))""",
    f"""SELECT code_inscription, {SEAT_COLUMNS}, if(holder_source IS NULL, 'accepted', 'uq') AS outcome,
        holder_source
    FROM sourced""",
)

CLASSIFY_ERRORS = build_query(
    outcomes_ctes("new", ENROLMENTS),
    "SELECT src_file, src_row, coalesce(fault, 'accepted') AS outcome FROM new_inscriptions_alone",
)

GATE_ALL_OR_NOTHING = build_query(
    outcomes_ctes("new", ENROLMENTS, {fk.parent: None for fk in ENROLMENTS.links}),
    """SELECT src_file, coalesce(fault, if(has_failed, 'withheld', 'accepted')) AS outcome,
        count(*) AS n
    FROM (SELECT *, bool_or(fault = 'data') OVER (PARTITION BY src_file) AS has_failed
        FROM new_inscriptions_alone)
    GROUP BY ALL""",
)

UPSERT = build_query(
    """latest AS (
        SELECT id_parcours, last(label ORDER BY src_file, src_row) AS label, true AS is_supplied
        FROM parcours_rows WHERE id_parcours IS NOT NULL GROUP BY id_parcours)""",
    """SELECT id_parcours, code_parcours, if(is_supplied, n.label, s.label) AS label, description,
        mention_id, date_creation, date_fin
    FROM parcours s FULL JOIN latest n USING (id_parcours)""",
)

LOOKUP_PARENTS = """
SELECT p.id_parcours, p.mention_id, m.label AS subject, d.label AS field, c.label AS faculty,
    u.nom AS institution
FROM parcours p
LEFT JOIN mentions m ON m.id_mention = p.mention_id
LEFT JOIN domaines d ON d.code = m.domaine_code
LEFT JOIN composantes c ON c.code = m.composante_code
LEFT JOIN institutions u ON u.id_institution = c.id_institution
"""

PREPARE_STRUCTURE = prepared_sheet_query(STRUCTURE_SHEET)
PREPARE_ENROLMENTS = prepared_sheet_query(
    ENROLMENT_SHEET, keep="src_file, src_row, received_at"
)

WRITE_TABLES = _sizes("")

LOAD_STRUCTURE = build_query(
    structure_import_ctes("new"),
    "SELECT entity, outcome, count(*) AS n FROM new_structure_log GROUP BY ALL",
)

LOAD_ENROLMENTS = build_query(
    enrolment_import_ctes("new"),
    "SELECT entity, outcome, count(*) AS n FROM new_enrolment_log GROUP BY ALL",
)

LOAD_ALL = build_query(full_import_ctes("new"), _sizes("new_"))

# The enrolment import's reject log, excluding its two free-text columns.
REJECTED_ENROLMENT_ROWS = build_query(
    enrolment_import_ctes("new"),
    f"""SELECT entity, record_key, outcome AS error_class, src_file, src_row
    FROM new_enrolment_log WHERE outcome IN {ERROR_OUTCOMES}""",
)

QUARANTINE_ROWS = build_query(
    enrolment_import_ctes("new"),
    f"""SELECT src_file, src_row, code_inscription, {SEAT_COLUMNS}, formation, outcome,
        list_sort(if(outcome = 'data', unfit, orphans)) AS fault_columns,
        EXISTS (SELECT 1 FROM new_inscriptions_outcomes w
            WHERE w.outcome = 'accepted' AND w.code_inscription = r.code_inscription
                AND (w.src_file, w.src_row) > (r.src_file, r.src_row)) AS is_stale
    FROM new_inscriptions_outcomes r WHERE outcome IN {ERROR_OUTCOMES}""",
)
