"""Random dirty data, with low-cardinality values to exercise interactions between import rules.

All names, ID card numbers, addresses and malformed cells are synthetic.
"""

import random
from datetime import date, datetime

from rollbook.model import DATE, INTEGER, STUDENT_DETAIL_COLUMNS

BLANKS = [None, "", "N/A", "null", " NA ", " ", "\u00a0\t"]
TEXTS = [
    "a",
    "A",
    "é",
    "e\u0301",
    "a b",
    "\u200bz",
    "😀",
    "～",
    "l'eau",
    "a\\b",
    "x,y",
    "7",
]
DATES = [
    *(
        "03/04/2001",
        "3-4-01",
        "2001-04-03T7:05",
        "04/25/2001",
        "3.4.98 10:00:00.5",
        "1/1/69",
    ),
    *("31/02/2001", "01/01/1500", "vers 1998", "04-25-2001", "3/4-2001", "22/09/1677"),
]
INTEGERS = ["2019", "2019.9", "+7.", "-0.5", "002147483647"]
BAD_INTEGERS = ["inconnu", "2019D", "2147483648", "1e3", ".5", "٢٠١٩", " "]
NAMES = [
    "ÉMILI",
    "Émili",
    "Emili",
    "Émil",
    "Émi li",
    "milÉi",
    "ΟΔΟΣ",
    "οδος",
    "İl😀",
    "il",
    "",
]
YEARS = ["2020-2021", "2021-2022", "2022/2023", "2023-24", "ÉTÉ %", ""]
LEVELS = ["L1", "l1", "L2"]


def generate_dirty_tables(
    seed: int, faulty_structure: bool = False
) -> dict[str, list[dict]]:
    """Generate all raw sheets and stored tables. The structure loads in full unless `faulty_structure` is set."""
    rng = random.Random(seed)

    def choose_or_null(values, null_rate=0.1):
        return None if rng.random() < null_rate else rng.choice(values)

    def make_keys(prefix, count):
        return [f"{prefix}{n}" for n in range(count)] + [prefix.lower() + "0", ""]

    def make_cell(values, blank_rate=0.06, limit=0):
        sample = rng.random()
        if sample < blank_rate:
            return rng.choice(BLANKS)
        if limit and sample > 0.97:
            return " " + "😀" * (limit + rng.randint(0, 1))
        padding = rng.choice(["", "", "", " ", "　"])
        return padding + rng.choice(values) + rng.choice(["", "\n"])

    def add_source_metadata(sheet_rows, prefix, n_files):
        files = [
            f"{prefix}{name}.xlsx"
            for name in ("B", "a", "～", "😀", "é 1", "z")[:n_files]
        ]
        for row_number, row in enumerate(sheet_rows):
            received_at = datetime(
                rng.randint(2023, 2025), 12, 31, rng.choice([0, 23]), 30
            )
            row |= {
                "src_file": rng.choice(files),
                "src_row": row_number,
                "received_at": received_at,
            }
        return sheet_rows

    def make_stored_rows(key_column, key_values, **columns):
        sampled_keys = [value for value in key_values if rng.random() < 0.75]
        columns["description"] = TEXTS
        return [
            {key_column: k}
            | {name: choose_or_null(choices) for name, choices in columns.items()}
            for k in sampled_keys
        ]

    institutions = make_keys("U", 4)
    faculties = make_keys("C", 6)
    fields = make_keys("D", 3)
    subjects = make_keys("M", 6)
    tracks = make_keys("P", 4)
    students = make_keys("E", 30)
    codes = make_keys("I", 160)

    def make_institution_row(key, inject_errors):
        names = [
            f"Name {other}"
            for other in (institutions + ["X", "Y"] if inject_errors else [key])
        ]
        return {
            "institution_id": make_cell([key + " "], blank_rate=0),
            "institution_nom": make_cell(
                names, blank_rate=0.1 * inject_errors, limit=255 * inject_errors
            ),
            "institution_type": make_cell(
                ["Public", "Privé"],
                blank_rate=0.1 * inject_errors,
                limit=10 * inject_errors,
            ),
        }

    def make_structure_row(inject_errors):
        def choose_key(values):
            return choose_or_null(
                [make_cell([value + " "], blank_rate=0) for value in values],
                null_rate=0.05,
            )

        def choose_year():
            return choose_or_null(
                BAD_INTEGERS if inject_errors and rng.random() < 0.05 else INTEGERS
            )

        return {
            "institution_id": choose_key(institutions + ["U9"] * inject_errors),
            "composante": choose_key(faculties),
            "domaine": choose_key(fields),
            "id_mention": choose_key(subjects),
            "id_parcours": choose_key(tracks),
            **{
                name: make_cell(TEXTS, limit=20 * inject_errors)
                for name in ("mention", "parcours")
            },
            **{
                f"label_{name}": make_cell(TEXTS, limit=100 * inject_errors)
                for name in ("composante", "domaine", "mention", "parcours")
            },
            "date_creation": choose_year(),
            "date_fin": choose_year(),
        }

    def make_enrolment_row():
        values_by_type = {DATE: DATES, INTEGER: INTEGERS * 12 + BAD_INTEGERS}
        return {
            "code_inscription": make_cell(
                codes + ["I0"] * 30, blank_rate=0.03, limit=50
            ),
            "code_etudiant": make_cell(
                students + ["E0", "E1"] * 25, blank_rate=0.03, limit=50
            ),
            "annee_universitaire": make_cell(
                YEARS + YEARS[:1] * 12, blank_rate=0.03, limit=9
            ),
            "id_parcours_caractere": make_cell(
                tracks + ["P0", "P1"] * 6 + ["PP1"], 0.03, limit=50
            ),
            "niveau": make_cell(LEVELS, blank_rate=0.03, limit=20),
            "formation": make_cell(TEXTS[:2], limit=20),
            **{
                c.name: make_cell(values_by_type.get(c.type, TEXTS), limit=c.limit)
                for c in STUDENT_DETAIL_COLUMNS
            },
        }

    card_numbers = [
        f"{n}{separator}1" for n in range(14) for separator in ("", "-", " ")
    ]
    dates = [date(2001, 4, 3), date(1998, 4, 3)]
    detail_choices = {
        c.name: {DATE: dates, INTEGER: [2019, 7]}.get(c.type, TEXTS)
        for c in STUDENT_DETAIL_COLUMNS
    }
    detail_choices |= {
        "nom": NAMES,
        "prenoms": ["A", "a", "b"],
        "sexe": ["F", "féminin", "M", "m", "?", ""],
        "cin": card_numbers + ["000"] * 40 + ["néant"],
        "mail": [f"{name}{n}@test.example" for n in range(20) for name in "Éé"]
        + ["aucun"] * 10,
    }
    first_institutions = [
        make_institution_row(key, faulty_structure) for key in institutions
    ]
    tables = {
        "raw_institutions": add_source_metadata(first_institutions, "0", 2)
        + add_source_metadata(
            [make_institution_row(rng.choice(institutions), True) for _ in range(24)],
            "1",
            6,
        ),
        "raw_structure": add_source_metadata(
            [make_structure_row(faulty_structure) for _ in range(90)], "0", 3
        )
        + add_source_metadata([make_structure_row(True) for _ in range(20)], "1", 6),
        "raw_enrolments": add_source_metadata(
            [make_enrolment_row() for _ in range(400)], "", 6
        ),
        "institutions": [
            row
            | {
                "nom": f"Name {row['id_institution']}".strip(),
                "type_institution": "Public",
            }
            for row in make_stored_rows("id_institution", institutions)
        ],
        "composantes": make_stored_rows(
            "code", faculties, label=TEXTS, id_institution=institutions
        ),
        "domaines": make_stored_rows("code", fields, label=TEXTS),
        "mentions": make_stored_rows(
            "id_mention",
            subjects,
            label=TEXTS,
            composante_code=faculties,
            domaine_code=fields,
        ),
        "parcours": make_stored_rows(
            "id_parcours",
            tracks,
            mention_id=subjects,
            date_creation=[2021],
            date_fin=[2020, 2022],
        ),
        "annees_universitaires": make_stored_rows("annee", YEARS + ["1999-2000"]),
        "etudiants": make_stored_rows("code_etudiant", students, **detail_choices),
        "inscriptions": make_stored_rows(
            "code_inscription",
            codes,
            code_etudiant=students + ["E0", "E1"] * 12,
            annee_universitaire=YEARS + YEARS[:1] * 5,
            id_parcours=tracks + ["P0", "P1"] * 3,
            niveau=LEVELS,
            formation=TEXTS[:2],
        ),
    }
    duplicates = [
        row | {"src_row": row["src_row"] + 1000}
        for row in tables["raw_enrolments"][:20]
    ]
    tables["raw_enrolments"] += duplicates
    for table in tables.values():
        rng.shuffle(table)
    return tables
