"""Schemas and constraints for the three input sheets and their eight target tables.

Loads, audits and DDL are all derived from these specs, so each length limit and foreign key is
declared once. Table and column names are the French ones that registry offices use.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

TEXT, INTEGER, DATE = "string", "int", "date"
_SPARK_TYPES = {TEXT: StringType(), INTEGER: IntegerType(), DATE: DateType()}

# These columns uniquely identify a sheet row and define the ordering for "first" and "last".
SOURCE_POSITION_COLUMNS = ("src_file", "src_row")


class TableProvider(Protocol):
    """Provides stored tables by name, e.g. a dict, a `Warehouse` or a `Dataset`."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ColumnSpec:
    """A table column; `cell` is its source column in the sheet, or None if maintained manually."""

    name: str
    type: str
    cell: str | None
    limit: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class SheetSpec:
    """An input sheet schema; `aliases` holds (alternative header, canonical name) pairs."""

    kind: str
    cells: tuple[str, ...]
    optional: tuple[str, ...] = ()
    aliases: tuple[tuple[str, str], ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.kind}"

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(cell for cell in self.cells if cell not in self.optional)

    @property
    def tables(self) -> list[TableSpec]:
        return [table for table in TABLES.values() if table.sheet == self]

    @property
    def targets(self) -> dict[str, ColumnSpec]:
        """Map each sheet column to a target column, which determines its type and length limit."""
        targets_by_cell = {
            column.cell: column for table in self.tables for column in table.fed
        }
        return {cell: targets_by_cell[cell] for cell in self.cells}

    def raw_name(self, cell: str) -> str:
        """Return the name of a sheet column in the raw table."""
        return next((alias for alias, name in self.aliases if name == cell), cell)


@dataclass(frozen=True)
class TableSpec:
    """A target table whose first column is its primary key.

    A sheet row with a null key or a null in `needed` is skipped, whereas one with a null in
    `not_null` is an error. Deduplication keeps the first row per key, or the last if
    `last_row_wins` is set.
    """

    name: str
    sheet: SheetSpec
    columns: tuple[ColumnSpec, ...]
    needed: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    unique_name: str | None = None
    last_row_wins: bool = False

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def fed(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.cell]

    @property
    def fed_names(self) -> list[str]:
        return [column.name for column in self.fed]

    @property
    def links(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, _SPARK_TYPES[c.type]) for c in self.columns]
        )


def _text_column(
    name: str,
    max_length: int,
    source_column: str | None = None,
    parent: str | None = None,
) -> ColumnSpec:
    return ColumnSpec(name, TEXT, source_column or name, max_length, parent)


def _integer_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, INTEGER, name)


def _date_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, DATE, name)


_DESCRIPTION_COLUMN = ColumnSpec("description", TEXT, cell=None)

# Student attributes denormalized onto every enrolment row, with maximum lengths in characters.
STUDENT_DETAIL_COLUMNS = (
    _text_column("numero_inscription", 50),
    _text_column("nom", 100),
    _text_column("prenoms", 150),
    _text_column("sexe", 20),
    _date_column("naissance_date"),
    _text_column("naissance_lieu", 100),
    _text_column("nationalite", 50),
    _integer_column("bacc_annee"),
    _text_column("bacc_serie", 50),
    _text_column("bacc_centre", 100),
    _text_column("adresse", 255),
    _text_column("telephone", 50),
    _text_column("mail", 100),
    _text_column("cin", 100),
    _date_column("cin_date"),
    _text_column("cin_lieu", 100),
)

# Enrolments must be unique by student, year, track and level.
ENROLMENT_NATURAL_KEY = (
    "code_etudiant",
    "annee_universitaire",
    "id_parcours",
    "niveau",
)

INSTITUTION_SHEET = SheetSpec(
    "institutions", cells=("institution_id", "institution_nom", "institution_type")
)
STRUCTURE_SHEET = SheetSpec(
    "structure",
    cells=(
        "institution_id",
        "composante",
        "label_composante",
        "domaine",
        "label_domaine",
        "id_mention",
        "mention",
        "label_mention",
        "id_parcours",
        "parcours",
        "label_parcours",
        "date_creation",
        "date_fin",
    ),
)
ENROLMENT_SHEET = SheetSpec(
    "enrolments",
    cells=(
        "code_inscription",
        *ENROLMENT_NATURAL_KEY,
        "formation",
        *(column.name for column in STUDENT_DETAIL_COLUMNS),
    ),
    optional=(
        "formation",
        "numero_inscription",
        "naissance_lieu",
        "nationalite",
        "bacc_serie",
        "bacc_centre",
        "adresse",
        "telephone",
        "mail",
        "cin",
        "cin_lieu",
    ),
    aliases=(("id_parcours_caractere", "id_parcours"),),
)
SHEETS = {
    sheet.kind: sheet for sheet in (INSTITUTION_SHEET, STRUCTURE_SHEET, ENROLMENT_SHEET)
}

INSTITUTIONS = TableSpec(
    "institutions",
    INSTITUTION_SHEET,
    (
        _text_column("id_institution", 32, "institution_id"),
        _text_column("nom", 255, "institution_nom"),
        _text_column("type_institution", 10, "institution_type"),
        _DESCRIPTION_COLUMN,
    ),
    not_null=("nom", "type_institution"),
    unique=("nom",),
    unique_name="uq_institutions_nom",
)
FACULTIES = TableSpec(
    "composantes",
    STRUCTURE_SHEET,
    (
        _text_column("code", 10, "composante"),
        _text_column("label", 100, "label_composante"),
        _DESCRIPTION_COLUMN,
        _text_column("id_institution", 32, "institution_id", parent="institutions"),
    ),
)
FIELDS = TableSpec(
    "domaines",
    STRUCTURE_SHEET,
    (
        _text_column("code", 10, "domaine"),
        _text_column("label", 100, "label_domaine"),
        _DESCRIPTION_COLUMN,
    ),
)
SUBJECTS = TableSpec(
    "mentions",
    STRUCTURE_SHEET,
    (
        _text_column("id_mention", 50),
        _text_column("code_mention", 20, "mention"),
        _text_column("label", 100, "label_mention"),
        _DESCRIPTION_COLUMN,
        _text_column("composante_code", 10, "composante", parent="composantes"),
        _text_column("domaine_code", 10, "domaine", parent="domaines"),
    ),
)
TRACKS = TableSpec(
    "parcours",
    STRUCTURE_SHEET,
    (
        _text_column("id_parcours", 50),
        _text_column("code_parcours", 20, "parcours"),
        _text_column("label", 100, "label_parcours"),
        _DESCRIPTION_COLUMN,
        _text_column("mention_id", 50, "id_mention", parent="mentions"),
        _integer_column("date_creation"),
        _integer_column("date_fin"),
    ),
    needed=("mention_id",),
)
YEARS = TableSpec(
    "annees_universitaires",
    ENROLMENT_SHEET,
    (_text_column("annee", 9, "annee_universitaire"), _DESCRIPTION_COLUMN),
)
STUDENTS = TableSpec(
    "etudiants",
    ENROLMENT_SHEET,
    (_text_column("code_etudiant", 50), *STUDENT_DETAIL_COLUMNS),
)
ENROLMENTS = TableSpec(
    "inscriptions",
    ENROLMENT_SHEET,
    (
        _text_column("code_inscription", 50),
        _text_column("code_etudiant", 50, parent="etudiants"),
        _text_column("annee_universitaire", 9, parent="annees_universitaires"),
        _text_column("id_parcours", 50, parent="parcours"),
        _text_column("niveau", 20),
        _text_column("formation", 20),
    ),
    needed=ENROLMENT_NATURAL_KEY,
    unique=ENROLMENT_NATURAL_KEY,
    unique_name="uq_etudiant_annee_parcours_niveau",
    last_row_wins=True,
)

# In dependency order: parent tables come before the tables that reference them.
TABLES = {
    table.name: table
    for table in (
        INSTITUTIONS,
        FACULTIES,
        FIELDS,
        SUBJECTS,
        TRACKS,
        YEARS,
        STUDENTS,
        ENROLMENTS,
    )
}
