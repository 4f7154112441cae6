"""DuckDB reference queries for the results of `reports`."""

from rollbook.queries.rules_sql import START_YEAR, ancestor_joins, union_all

ENROLMENT_DETAILS = f"""
SELECT i.*, e.nom, e.prenoms, e.sexe, e.naissance_date, a.description AS annee_description,
    p.label AS label_parcours, p.mention_id AS id_mention, m.label AS label_mention, m.domaine_code,
    d.label AS label_domaine, m.composante_code, c.label AS label_composante, c.id_institution,
    u.nom AS institution_nom, u.type_institution
FROM {ancestor_joins()}
"""

STUDENT_DOSSIERS = """
SELECT e.code_etudiant, nom, prenoms, coalesce(
    list(struct_pack(code_inscription, annee_universitaire, id_parcours, niveau, formation)
        ORDER BY code_inscription) FILTER (code_inscription IS NOT NULL), []) AS enrolments
FROM etudiants e LEFT JOIN inscriptions i ON i.code_etudiant = e.code_etudiant
GROUP BY e.code_etudiant, nom, prenoms
"""

STRUCTURE_CHILDREN = union_all(
    f"""SELECT '{parent}' AS parent_table, p.{parent_key} AS parent_key,
        coalesce(list_sort(list(c.{child_key}) FILTER (c.{foreign_key} IS NOT NULL)), []) AS children,
        count(c.{child_key}) AS n_children
    FROM {parent} p LEFT JOIN {child} c ON c.{foreign_key} = p.{parent_key} GROUP BY p.{parent_key}"""
    for parent, parent_key, child, child_key, foreign_key in (
        ("institutions", "id_institution", "composantes", "code", "id_institution"),
        ("composantes", "code", "mentions", "id_mention", "composante_code"),
        ("domaines", "code", "mentions", "id_mention", "domaine_code"),
        ("mentions", "id_mention", "parcours", "id_parcours", "mention_id"),
    )
)

STRUCTURE_CHILDREN_PAGES = f"""
SELECT parent_table, parent_key, (skipped // 100 + 1)::INTEGER AS page,
    children[skipped + 1 : skipped + 100] AS children, n_children
FROM ({STRUCTURE_CHILDREN}), unnest(range(0, greatest(n_children, 1), 100)) AS pages(skipped)
"""

TRACK_CATALOGUE = """
SELECT c.id_institution AS institution_id, m.composante_code AS composante,
    c.label AS label_composante, m.domaine_code AS domaine, d.label AS label_domaine,
    p.mention_id AS id_mention, m.code_mention AS mention, m.label AS label_mention, p.id_parcours,
    p.code_parcours AS parcours, p.label AS label_parcours, p.date_creation, p.date_fin
FROM parcours p
LEFT JOIN mentions m ON m.id_mention = p.mention_id
LEFT JOIN composantes c ON c.code = m.composante_code
LEFT JOIN domaines d ON d.code = m.domaine_code
"""

EXPORT_YEAR_ROSTERS = """
SELECT annee, code_inscription, i.code_etudiant, id_parcours, niveau, nom, prenoms
FROM annees_universitaires
LEFT JOIN inscriptions i ON annee_universitaire = annee
LEFT JOIN etudiants e ON e.code_etudiant = i.code_etudiant
"""

_ROLLUP_COLUMNS = (
    "annee_universitaire, id_institution, composante_code, id_mention, id_parcours"
)
HEADCOUNT_ROLLUP = f"""
SELECT CAST(5 - bit_count(grouping({_ROLLUP_COLUMNS})) AS INTEGER) AS depth, {_ROLLUP_COLUMNS}, count(*) AS enrolments,
    count(DISTINCT code_etudiant) AS students
FROM (
    SELECT i.*, c.id_institution, m.composante_code, p.mention_id AS id_mention FROM {ancestor_joins()})
GROUP BY ROLLUP ({_ROLLUP_COLUMNS})
"""

STUDENT_MIX_BY_FIELD = f"""
SELECT annee_universitaire, domaine_code, niveau, count(*) AS students,
    count(*) FILTER (sexe GLOB '[Ff]*') AS women, count(*) FILTER (sexe GLOB '[Mm]*') AS men,
    median({START_YEAR} - year(naissance_date)) AS median_age
FROM (
    SELECT DISTINCT i.annee_universitaire, m.domaine_code, i.niveau, e.* FROM {ancestor_joins()}
    WHERE e.code_etudiant IS NOT NULL)
GROUP BY annee_universitaire, domaine_code, niveau
"""

_DATED_CTE = f"""dated AS (
    SELECT *, {START_YEAR} AS start_year FROM inscriptions
    WHERE code_etudiant IS NOT NULL AND start_year IS NOT NULL)"""

LEVEL_TRANSITIONS = f"""
WITH {_DATED_CTE}, levels AS (FROM dated WHERE niveau IS NOT NULL)
SELECT a.start_year, a.niveau AS from_niveau, b.niveau AS to_niveau,
    count(DISTINCT a.code_etudiant) AS students
FROM levels a
LEFT JOIN levels b ON b.code_etudiant = a.code_etudiant AND b.start_year = a.start_year + 1
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH {_DATED_CTE},
entries AS (SELECT code_etudiant, min(start_year) AS cohort FROM dated GROUP BY ALL),
cohorts AS (SELECT cohort, count(*) AS cohort_size FROM entries GROUP BY ALL)
SELECT cohort, start_year - cohort AS years_since, count(DISTINCT code_etudiant) AS students,
    cohort_size, students / cohort_size AS share
FROM dated JOIN entries USING (code_etudiant) JOIN cohorts USING (cohort)
GROUP BY cohort, start_year, cohort_size
"""

CONCURRENT_ENROLMENTS = f"""
SELECT i.code_etudiant, i.annee_universitaire,
    list_sort(list(DISTINCT c.id_institution)) AS institution_ids, count(*) AS n_enrolments
FROM {ancestor_joins()}
WHERE list_count([i.code_etudiant, i.annee_universitaire, c.id_institution]) = 3
GROUP BY i.code_etudiant, i.annee_universitaire HAVING count(DISTINCT c.id_institution) > 1
"""

ENROLMENTS_OUTSIDE_TRACK_YEARS = f"""
SELECT code_inscription, id_parcours, {START_YEAR} AS start_year, date_creation, date_fin,
    if(start_year < date_creation, 'before_creation', 'after_end') AS problem
FROM inscriptions JOIN parcours USING (id_parcours)
WHERE start_year < date_creation OR start_year > date_fin
"""
