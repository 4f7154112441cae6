"""DuckDB SQL for the results of `loads`."""

from rollbook import model
from rollbook.model import ENROLMENTS, STUDENTS, TableSpec
from rollbook.queries.rules_sql import (
    state_after_import,
    enrolment_import_ctes,
    outcomes_ctes,
    prepared_sheet_query,
    build_query,
    structure_import_ctes,
    table_load_ctes,
    cast_expr,
)


def _load_query(table: TableSpec) -> str:
    return build_query(table_load_ctes("new", table), f"SELECT * FROM new_{table.name}")


STAGE_STRUCTURE = prepared_sheet_query(model.STRUCTURE_SHEET)
STAGE_ENROLMENTS = prepared_sheet_query(model.ENROLMENT_SHEET)

LOAD_INSTITUTIONS = _load_query(model.INSTITUTIONS)
LOAD_COMPOSANTES = _load_query(model.FACULTIES)
LOAD_DOMAINES = _load_query(model.FIELDS)
LOAD_MENTIONS = _load_query(model.SUBJECTS)
LOAD_PARCOURS = _load_query(model.TRACKS)
LOAD_ANNEES = _load_query(model.YEARS)
LOAD_ETUDIANTS = _load_query(STUDENTS)
LOAD_INSCRIPTIONS = _load_query(ENROLMENTS)

LOAD_STUDENTS_FILE_BY_FILE = build_query(
    outcomes_ctes("file", STUDENTS, scope="src_file"),
    "files AS (SELECT src_file, min(received_at) AS arrived FROM raw_enrolments GROUP BY ALL)",
    f"""latest AS (
        SELECT {", ".join(f"{cast_expr(column)} AS {column.name}" for column in STUDENTS.columns)},
            src_file AS loaded_from, count(*) OVER (PARTITION BY code_etudiant) AS n_loads
        FROM file_etudiants_outcomes JOIN files USING (src_file) WHERE outcome = 'accepted'
        QUALIFY 1 =
            row_number() OVER (PARTITION BY code_etudiant ORDER BY arrived DESC, src_file DESC))""",
    """SELECT * FROM latest
    UNION ALL SELECT *, NULL, 0 FROM etudiants ANTI JOIN latest USING (code_etudiant)""",
)

QUARANTINE_STUDENTS = build_query(
    outcomes_ctes("new", STUDENTS),
    """students AS (
        SELECT code_etudiant, count(*) AS sheet_rows,
            min({file: src_file, line: src_row}) FILTER (unfit = []) AS good
        FROM new_etudiants_outcomes GROUP BY ALL)""",
    """SELECT code_etudiant, src_file, src_row, list_sort(unfit) AS fault_columns,
        code_etudiant IN (SELECT code_etudiant FROM etudiants) AS is_stored, sheet_rows,
        good.file AS valid_file, good.line AS valid_row
    FROM new_etudiants_outcomes JOIN students USING (code_etudiant) WHERE outcome = 'data'""",
)

REPLAY_REJECTED_ENROLMENTS = build_query(
    enrolment_import_ctes("one"),
    structure_import_ctes("one"),
    f"""retried AS (
        SELECT src_file, src_row, {", ".join(ENROLMENTS.names)}, EXISTS (
            SELECT 1 FROM one_inscriptions_outcomes w
            WHERE w.outcome = 'accepted' AND w.code_inscription = r.code_inscription
                AND (w.src_file, w.src_row) > (r.src_file, r.src_row)) AS is_stale
        FROM one_inscriptions_outcomes r WHERE outcome = 'fk')""",
    outcomes_ctes(
        "two",
        ENROLMENTS,
        state_after_import("one"),
        rows="(FROM retried WHERE NOT is_stale)",
    ),
    """SELECT src_file, src_row, code_inscription, outcome FROM two_inscriptions_outcomes
    UNION ALL SELECT src_file, src_row, code_inscription, 'stale' FROM retried WHERE is_stale""",
)
