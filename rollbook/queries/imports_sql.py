"""DuckDB SQL for the results of `imports`."""

from rollbook.model import ENROLMENT_SHEET, TABLES
from rollbook.queries.rules_sql import (
    ERROR_OUTCOMES,
    state_after_import,
    ancestor_joins,
    enrolment_import_ctes,
    build_query,
    structure_import_ctes,
    union_all,
    full_import_ctes,
)

_FIRST_LOAD = full_import_ctes(
    "new", {name: f"(FROM {name} WHERE false)" for name in TABLES}
)

IMPORT_ALL = build_query(
    full_import_ctes("new"),
    "SELECT entity, outcome, count(*) AS n FROM new_log GROUP BY ALL",
)

# The reject log, excluding its two free-text columns.
REJECTED_ROWS = build_query(
    full_import_ctes("new"),
    f"""SELECT entity, record_key, outcome AS error_class, src_file, src_row
    FROM new_log WHERE outcome IN {ERROR_OUTCOMES}""",
)

IMPORT_FIRST_LOAD = build_query(
    _FIRST_LOAD,
    f"""SELECT i.*, e.nom, e.prenoms, e.naissance_date, p.label AS label_parcours,
        p.mention_id AS id_mention, m.label AS label_mention, m.composante_code, m.domaine_code,
        c.id_institution, u.nom AS institution_nom
    FROM {ancestor_joins("new_")}""",
)

IMPORT_INTO_DATABASE = build_query(
    _FIRST_LOAD,
    """SELECT e.*, count(i.code_inscription) AS n_enrolments
    FROM new_etudiants e LEFT JOIN new_inscriptions i ON i.code_etudiant = e.code_etudiant
    GROUP BY ALL""",
)

IMPORT_STRUCTURE = build_query(
    structure_import_ctes("new"),
    """SELECT 'parcours' AS entity, id_parcours AS record_key, label, code_parcours AS code,
        description, mention_id AS parent_key, NULL AS domaine_code, date_creation, date_fin
    FROM new_parcours
    UNION ALL
    SELECT 'mentions', id_mention, label, code_mention, description, composante_code, domaine_code,
        NULL, NULL
    FROM new_mentions
    UNION ALL
    SELECT 'domaines', code, label, NULL, description, NULL, NULL, NULL, NULL FROM new_domaines
    UNION ALL
    SELECT 'composantes', code, label, NULL, description, id_institution, NULL, NULL, NULL
    FROM new_composantes
    UNION ALL
    SELECT 'institutions', id_institution, nom, type_institution, description, NULL, NULL, NULL,
        NULL
    FROM new_institutions""",
)

IMPORT_ENROLMENTS = build_query(
    enrolment_import_ctes("new"),
    """SELECT i.*, e.nom, e.prenoms, e.naissance_date, e.bacc_annee
    FROM new_inscriptions i LEFT JOIN new_etudiants e ON e.code_etudiant = i.code_etudiant""",
)

IMPORT_RERUN = build_query(
    full_import_ctes("one"),
    full_import_ctes("two", state_after_import("one")),
    union_all(
        f"""SELECT '{name}' AS entity, (SELECT count(*) FROM {name}) AS rows_stored,
            (SELECT count(*) FROM one_{name}) AS rows_first,
            (SELECT count(*) FROM two_{name}) AS rows_second,
            (SELECT count(*) FROM (FROM one_{name} EXCEPT FROM {name})) AS changed_first,
            (SELECT count(*) FROM (FROM two_{name} EXCEPT FROM one_{name})) AS changed_second"""
        for name in TABLES
    ),
)

IMPORT_RESUME_AFTER_STOP = build_query(
    full_import_ctes("new"),
    union_all(
        f"""SELECT '{name}' AS entity, n.{table.key} AS record_key,
            if(n.{table.key} IN (SELECT {table.key} FROM {name}), 'updated', 'inserted') AS change,
            {2 if name == "inscriptions" else 1} AS written_in
        FROM (FROM new_{name} EXCEPT FROM {name}) n""" for name, table in TABLES.items()
    ),
)

_NEWEST_FILE = "SELECT arg_max(src_file, (received_at, src_file)) FROM raw_enrolments"

IMPORT_SMALL_DELIVERY = build_query(
    enrolment_import_ctes("new", where=f"src_file = ({_NEWEST_FILE})"),
    *(
        f"""marked_{name} AS (
            SELECT n.*, CASE WHEN s.{key} IS NULL THEN 'inserted'
                WHEN s IS DISTINCT FROM n THEN 'updated' ELSE 'unchanged' END AS change
            FROM new_{name} n LEFT JOIN {name} s ON s.{key} = n.{key})"""
        for name, key in (
            ("etudiants", "code_etudiant"),
            ("inscriptions", "code_inscription"),
        )
    ),
    """SELECT i.* EXCLUDE (change), e.nom, e.adresse, e.telephone, i.change AS enrolment_change,
        e.change AS student_change
    FROM marked_inscriptions i LEFT JOIN marked_etudiants e ON e.code_etudiant = i.code_etudiant""",
)

IMPORT_INTO_CATALOG = build_query(
    full_import_ctes("new"),
    union_all(
        f"""SELECT '{stage}' AS stage, '{name}' AS entity, count(*) AS n_rows,
            count(*) - count(s.{table.key}) AS n_inserted,
            count(s.{table.key}) FILTER (s IS DISTINCT FROM n) AS n_updated
        FROM {"new_" * (table.sheet.kind in loaded_sheets)}{name} n
        LEFT JOIN {name} s ON s.{table.key} = n.{table.key}"""
        for stage, loaded_sheets in (
            ("stored", ()),
            ("structure", ("institutions", "structure")),
            ("enrolments", ("institutions", "structure", "enrolments")),
        )
        for name, table in TABLES.items()
    ),
)

# The reject history, excluding run IDs and timestamps.
REJECTS_OF_TWO_RUNS = build_query(
    enrolment_import_ctes("one"),
    full_import_ctes(
        "two", {table.name: f"one_{table.name}" for table in ENROLMENT_SHEET.tables}
    ),
    "logs AS (SELECT 1 AS run_number, * FROM one_enrolment_log UNION ALL SELECT 2, * FROM two_log)",
    f"""SELECT run_number, entity, src_file, src_row, record_key, outcome AS error_class,
        min(run_number) OVER runs AS first_run, max(run_number) OVER runs = 2 AS is_open
    FROM logs WHERE outcome IN {ERROR_OUTCOMES} WINDOW runs AS (PARTITION BY entity, src_file, src_row)""",
)
