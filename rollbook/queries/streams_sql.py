"""DuckDB reference queries for `streams`, whose results match a single batch over all rows."""

from rollbook.model import ENROLMENTS
from rollbook.queries.loads_sql import LOAD_ETUDIANTS
from rollbook.queries.rules_sql import enrolment_import_ctes, outcomes_ctes, build_query

STREAM_LOAD_STUDENTS = LOAD_ETUDIANTS

STREAM_IMPORT_ENROLMENTS = build_query(
    enrolment_import_ctes("new"), "SELECT * FROM new_inscriptions"
)

STREAM_DAILY_QUALITY = build_query(
    outcomes_ctes(
        "new", ENROLMENTS, {"etudiants": None, "annees_universitaires": None}
    ),
    """SELECT CAST(received_at AS DATE) AS received_day, count(*) AS n_rows,
        count(*) FILTER (fault = 'missing_key') AS n_missing_key,
        count(*) FILTER (fault = 'data') AS n_too_long,
        count(*) FILTER (fault = 'fk') AS n_unknown_track,
        count(*) FILTER (fault IS NULL) AS n_passed
    FROM new_inscriptions_alone JOIN raw_enrolments USING (src_file, src_row) GROUP BY ALL""",
)
