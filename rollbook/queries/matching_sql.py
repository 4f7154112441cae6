"""DuckDB SQL for the rule-based results of `matching`, using brute-force pairwise comparison."""

from rollbook.queries.rules_sql import build_query


def _lower_case(expr: str) -> str:
    """Return SQL that applies Unicode default lowercasing.

    DuckDB's `lower` alone does not handle the dotted I or the final sigma.
    """
    sigma_expr = rf"regexp_replace({expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({sigma_expr}, 'İ', 'i' || chr(775)))"


def _edit_distance(left: str, right: str) -> str:
    """Return SQL for the Levenshtein distance in code points.

    DuckDB's `levenshtein` counts bytes, so each character is first encoded as a single byte.
    """
    alphabet = f"list_sort(list_distinct(string_split({left} || {right}, '')))"
    encoded_exprs = (
        f"array_to_string([chr(list_position({alphabet}, c)) "
        f"FOR c IN string_split({expr}, '') IF c <> ''] || ['.'], '')"
        for expr in (left, right)
    )
    return f"levenshtein({', '.join(encoded_exprs)})"


SUGGEST_TRACKS_FOR_ORPHANS = build_query(
    f"""orphans AS (
        SELECT id_parcours AS unknown_id, {_lower_case("id_parcours")} AS text, count(*) AS n_rows
        FROM inscriptions_rows ANTI JOIN parcours USING (id_parcours)
        WHERE id_parcours IS NOT NULL GROUP BY id_parcours)""",
    f"known AS (SELECT id_parcours, {_lower_case('id_parcours')} AS text FROM parcours)",
    """close AS MATERIALIZED (
        SELECT unknown_id, id_parcours, o.text AS a, k.text AS b FROM orphans o JOIN known k
        ON length(k.text) BETWEEN length(o.text) - 1 AND length(o.text) + 1
        WHERE levenshtein(o.text, k.text) <= 4)""",
    f"near AS (SELECT *, {_edit_distance('a', 'b')}::INTEGER AS edits FROM close WHERE edits <= 1)",
    """SELECT unknown_id, n_rows, count(id_parcours) AS n_near,
        first(id_parcours ORDER BY edits, id_parcours) AS suggested_id, min(edits) AS distance
    FROM orphans LEFT JOIN near USING (unknown_id) GROUP BY ALL""",
)

SIMILAR_STUDENTS = f"""
WITH named AS (
    SELECT code_etudiant, naissance_date, {_lower_case("nom || ' ' || prenoms")} AS text
    FROM etudiants),
close AS MATERIALIZED (
    SELECT l.code_etudiant AS code_a, r.code_etudiant AS code_b, l.text AS a, r.text AS b
    FROM named l JOIN named r USING (naissance_date)
    WHERE l.code_etudiant < r.code_etudiant AND levenshtein(l.text, r.text) <= 8)
SELECT code_a, code_b, {_edit_distance("a", "b")}::INTEGER AS distance FROM close WHERE distance <= 2
"""

STUDENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE holders AS (
    SELECT code_etudiant, regexp_replace(cin, '[^0-9]', '', 'g') AS identifier FROM etudiants
    WHERE identifier <> ''
    UNION ALL SELECT code_etudiant, {_lower_case("mail")} FROM etudiants WHERE mail LIKE '%@%'),
personal AS (FROM holders QUALIFY count(*) OVER (PARTITION BY identifier) <= 10),
links AS (
    SELECT a.code_etudiant AS here, b.code_etudiant AS there
    FROM personal a JOIN personal b USING (identifier)),
reached AS (
    SELECT code_etudiant, code_etudiant AS other FROM etudiants
    UNION SELECT code_etudiant, there FROM reached JOIN links ON here = other)
SELECT code_etudiant, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

_MERGED_DETAILS = ", ".join(
    f"any_value({name} ORDER BY code_etudiant) AS {name}"
    for name in ("nom", "prenoms", "naissance_date", "telephone", "mail", "cin")
)

MERGE_DUPLICATE_STUDENTS = f"""
WITH clusters AS ({STUDENT_IDENTITY_CLUSTERS}),
merged AS (
    SELECT cluster_id, {_MERGED_DETAILS}
    FROM etudiants JOIN clusters USING (code_etudiant) GROUP BY cluster_id),
moved AS (
    SELECT *, coalesce(cluster_id, code_etudiant) AS new_code
    FROM inscriptions LEFT JOIN clusters USING (code_etudiant))
SELECT code_inscription, moved.code_etudiant AS old_code, new_code AS code_etudiant,
    if(new_code || annee_universitaire || id_parcours || niveau IS NULL, code_inscription,
        min(code_inscription) OVER (PARTITION BY new_code, annee_universitaire, id_parcours, niveau)
    ) AS kept_as,
    merged.* EXCLUDE (cluster_id)
FROM moved LEFT JOIN merged USING (cluster_id)
"""
