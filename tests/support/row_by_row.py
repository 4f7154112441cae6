"""Pure-Python reference implementation of the enrolment import, for jobs with no SQL equivalent."""

import re
from collections import Counter
from datetime import date

from rollbook.functions.cells import MISSING_MARKERS
from rollbook.model import (
    ENROLMENT_SHEET,
    ENROLMENTS,
    INTEGER,
    ENROLMENT_NATURAL_KEY,
    STUDENTS,
    TableSpec,
)
from tests.support.tables import read_rows

ENROLMENT_KEY = ENROLMENTS.key


def clean_value(cell: str | None) -> str | None:
    return None if cell is None or cell in MISSING_MARKERS else cell.strip()


def integer(text: str | None) -> int | None:
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text or ""):
        return None
    number = int(text.split(".")[0])
    return number if -(2**31) <= number < 2**31 else None


def day(text: str | None) -> date | None:
    text = re.sub(r"[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\Z", "", text or "")
    for date_format in ("d/m/y", "d-m-y", "d.m.y", "Y-m-d", "m/d/y"):
        tokens = text.split(date_format[1])
        parts = dict(zip(date_format[::2], tokens))
        widths = {"d": (1, 2), "m": (1, 2), "y": (2, 4), "Y": (4,)}
        part_checks = (
            n.isascii() and n.isdigit() and len(n) in widths[part]
            for part, n in parts.items()
        )
        if len(tokens) != 3 or not all(part_checks):
            continue
        year = parts.get("y") or parts["Y"]
        century = 0 if len(year) == 4 else 1900 if int(year) >= 69 else 2000
        try:
            parsed = date(century + int(year), int(parts["m"]), int(parts["d"]))
        except ValueError:
            continue
        return parsed if date(1677, 9, 22) <= parsed <= date(2262, 4, 11) else None
    return None


def conforms_to_schema(table: TableSpec, row: dict) -> bool:
    non_null_cells = [
        (column, row[column.cell])
        for column in table.fed
        if row[column.cell] is not None
    ]
    too_long = any(
        column.limit and len(text) > column.limit for column, text in non_null_cells
    )
    has_bad_integer = any(
        column.type == INTEGER and integer(text) is None
        for column, text in non_null_cells
    )
    return not (too_long or has_bad_integer)


def seat(row: dict) -> tuple:
    return tuple(row[name] for name in ENROLMENT_NATURAL_KEY)


class InMemoryDataset:
    """In-memory copy of a dataset's tables, with the enrolment sheet cleaned and in source order."""

    def __init__(self, data_dir: str):
        raw_rows = read_rows(data_dir, "raw_enrolments")
        raw_rows.sort(key=lambda row: (row["src_file"], row["src_row"]))
        raw_names = {
            cell: ENROLMENT_SHEET.raw_name(cell) for cell in ENROLMENT_SHEET.cells
        }
        self.sheet = [
            row | {cell: clean_value(row[name]) for cell, name in raw_names.items()}
            for row in raw_rows
        ]
        self.tracks = {row["id_parcours"] for row in read_rows(data_dir, "parcours")}
        self.students = {
            row["code_etudiant"]: row for row in read_rows(data_dir, "etudiants")
        }
        self.enrolments = {
            row[ENROLMENT_KEY]: row for row in read_rows(data_dir, "inscriptions")
        }

    def valid_rows(self, rows: list[dict]) -> list[dict]:
        """Upsert the students and return the rows that pass the null, schema and foreign key checks.

        The year needs no foreign key check: any year that fits its column is loaded from the row itself.
        """
        for code, first_row in {
            row["code_etudiant"]: row for row in reversed(rows)
        }.items():
            if code is not None and conforms_to_schema(STUDENTS, first_row):
                self.students[code] = first_row
        return [
            row
            for row in rows
            if None not in (row[ENROLMENT_KEY], *seat(row))
            and conforms_to_schema(ENROLMENTS, row)
            and row["code_etudiant"] in self.students
            and row["id_parcours"] in self.tracks
        ]

    def run_import(self, rows: list[dict]) -> set[str]:
        """Import one batch of rows and return the accepted enrolment codes."""
        valid_rows = self.valid_rows(rows)
        latest_by_code = {row[ENROLMENT_KEY]: row for row in valid_rows}
        codes_by_natural_key: dict[tuple, set[str]] = {}
        for code, row in self.enrolments.items():
            codes_by_natural_key.setdefault(seat(row), set()).add(code)
        accepted = set()
        for row in valid_rows:
            code = row[ENROLMENT_KEY]
            if row is latest_by_code[code] and codes_by_natural_key.setdefault(
                seat(row), {code}
            ) == {code}:
                self.enrolments[code] = row
                accepted.add(code)
        return accepted

    def listing(self, get_extra_values) -> list[tuple]:
        """Return each enrolment's six column values, followed by `get_extra_values(row)`."""
        rows = self.enrolments.values()
        return [
            (*(row[name] for name in ENROLMENTS.names), *get_extra_values(row))
            for row in rows
        ]


def in_row_order(data_dir: str) -> list[tuple]:
    dataset = InMemoryDataset(data_dir)
    applied_counts = Counter()
    rejected_counts = Counter()
    table = dataset.enrolments
    natural_key_counts = Counter(map(seat, table.values()))
    for row in dataset.valid_rows(dataset.sheet):
        code = row[ENROLMENT_KEY]
        current_key = seat(table[code]) if code in table else None
        if natural_key_counts[seat(row)] > (current_key == seat(row)):
            rejected_counts[code] += 1
        else:
            natural_key_counts[current_key] -= 1
            natural_key_counts[seat(row)] += 1
            table[code] = row
            applied_counts[code] += 1
    return dataset.listing(
        lambda row: (
            applied_counts[row[ENROLMENT_KEY]],
            rejected_counts[row[ENROLMENT_KEY]],
        )
    )


def until_stable(data_dir: str) -> list[tuple]:
    dataset, first_run_by_code, run_number = InMemoryDataset(data_dir), {}, 1
    while new_codes := dataset.run_import(dataset.sheet) - set(first_run_by_code):
        first_run_by_code |= dict.fromkeys(new_codes, run_number)
        run_number += 1
    return dataset.listing(lambda row: (first_run_by_code.get(row[ENROLMENT_KEY]),))


def year_by_year(data_dir: str) -> list[tuple]:
    dataset, load_year_by_code = InMemoryDataset(data_dir), {}
    for year in sorted({row["received_at"].year for row in dataset.sheet}):
        rows = [row for row in dataset.sheet if row["received_at"].year == year]
        load_year_by_code |= dict.fromkeys(dataset.run_import(rows), year)

    def get_extra_values(row: dict) -> tuple:
        student = dataset.students.get(row["code_etudiant"], {})
        return (
            student.get("adresse"),
            student.get("telephone"),
            load_year_by_code.get(row[ENROLMENT_KEY]),
        )

    return dataset.listing(get_extra_values)
