"""Staging: type the raw tables and harmonise the layouts that change by year.

Every staging function is a single projection (plus, for the 2025 satellites,
one left join to the staged schools), so it runs as one narrow stage over the
Parquet scan with no shuffle except that join. The ``land_*`` jobs write the
staged table into a fresh run folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import quadro
from quadro.functions import any_flag, parse_int
from quadro.functions.parsing import parse_double_sql, parse_int_sql
from quadro.operators.reshape import column_or_null, unpivot_long
from quadro.plans import specs
from quadro.plans.row_rules import violation_counts
from quadro.session import broadcast_by_measured_size, persist_run_table
from quadro.sources.files import folder_signature
from quadro.sources.stored import digest, stored_and_counted, write_counted
from quadro.sources.tables import RawTables

# Seven ASCII digits and nothing else: no spaces, no trailing newline.
MUNICIPALITY_ID_PATTERN = r"\A[0-9]{7}\z"
# Edition year written in the exam file name.
EDITION_PATTERN = r"(20[0-9]{2})"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class _Layout:
    """SQL text of staged columns over one raw layout; absent raw columns
    become typed NULLs. The schema is fetched once."""

    def __init__(self, raw: DataFrame):
        self.have = set(raw.columns)

    def text(self, raw_name: str) -> str:
        return _q(raw_name) if raw_name in self.have else "CAST(NULL AS string)"

    def int(self, raw_name: str) -> str:
        return parse_int_sql(raw_name) if raw_name in self.have else "CAST(NULL AS int)"

    def double(self, raw_name: str, typed: bool = False) -> str:
        if raw_name not in self.have:
            return "CAST(NULL AS double)"
        return f"try_cast({_q(raw_name)} AS double)" if typed else parse_double_sql(raw_name)


def _as(expr: str, name: str) -> str:
    return f"{expr} AS {_q(name)}"


# ------------------------------------------------------------------ schools
IDENTITY_RAW = {"id_municipio": "CO_MUNICIPIO", "id_escola": "CO_ENTIDADE"}


def stage_school_history(raw: DataFrame) -> DataFrame:
    """Staged 2019-2024 school-years: one row per raw row, repeats kept."""
    lay = _Layout(raw)
    exprs = []
    for name in specs.SCHOOL_HISTORY_COLUMNS:
        if name == "ano":
            expr = lay.int("NU_ANO_CENSO")
        elif name in specs.SCHOOL_TEXT:
            expr = lay.text(name.upper())
        elif name in IDENTITY_RAW:
            expr = lay.text(IDENTITY_RAW[name])
        elif name == "in_bas":
            expr = "CAST(NULL AS int)"
        else:
            expr = lay.int(name.upper())
        exprs.append(_as(expr, name))
    typed = raw.selectExpr(*exprs)
    late = F.col("ano") >= specs.HISTORY_LATE_COLUMNS_FROM
    return typed.withColumns(
        {c: F.when(late, F.col(c)) for c in specs.HISTORY_LATE_COLUMNS}
        | {"in_bas": any_flag(specs.HISTORY_BASIC_STAGES)}
    )


def stage_school_2025(raw: DataFrame) -> DataFrame:
    """Staged 2025 schools with the stage flags of the older layout rebuilt."""
    lay = _Layout(raw)
    derived = {
        "in_inf": any_flag(specs.STAGE_2025_INF),
        "in_fund": any_flag(specs.STAGE_2025_FUND),
        "in_med": any_flag(specs.STAGE_2025_MED),
        "in_eja": any_flag(specs.STAGE_2025_EJA),
        "in_prof": any_flag(specs.STAGE_2025_PROF),
        "in_bas": any_flag(specs.STAGE_2025_BASIC),
        "in_med_padronizado": any_flag(specs.STAGE_2025_MED),
    }
    exprs = []
    for name in specs.SCHOOL_2025_COLUMNS:
        if name in derived:
            continue
        if name == "ano":
            expr = lay.int("NU_ANO_CENSO")
        elif name in specs.SCHOOL_TEXT:
            expr = lay.text(name.upper())
        elif name in IDENTITY_RAW:
            expr = lay.text(IDENTITY_RAW[name])
        else:
            expr = lay.int(name.upper())
        exprs.append(_as(expr, name))
    return raw.selectExpr(*exprs).withColumns(derived)


def _school_territory(schools_2025: DataFrame) -> DataFrame:
    return schools_2025.selectExpr(
        "ano AS _t_ano", "id_escola AS _t_id", *[f"{c} AS _t_{c}" for c in specs.TERRITORY_2025]
    )


def type_counts_2025(raw: DataFrame, counts: list[str]) -> DataFrame:
    """A 2025 count table typed, under the school id as delivered."""
    lay = _Layout(raw)
    return raw.selectExpr(_as(lay.int("NU_ANO_CENSO"), "ano"), "CO_ENTIDADE AS id_escola", *[_as(lay.int(c.upper()), c) for c in counts])


def stage_satellite_2025(raw: DataFrame, schools_2025: DataFrame, counts: list[str]) -> DataFrame:
    """A 2025 count table typed, with territory from the staged schools.

    The match is on equal year and exact school id; a row whose school is
    absent keeps its counts with NULL territory (its school id included).
    """
    typed = type_counts_2025(raw, counts).withColumnRenamed("id_escola", "_co_entidade")
    territory = _school_territory(schools_2025)
    joined = typed.join(
        territory,
        (typed["ano"] == territory["_t_ano"]) & (typed["_co_entidade"] == territory["_t_id"]),
        "left",
    )
    return joined.selectExpr("ano", *[f"_t_{c} AS {c}" for c in specs.TERRITORY_2025], *counts)


COURSE_SCHOOL_TAKEN = ["co_uf", "sg_uf", "id_municipio", "no_municipio", "tp_dependencia", "tp_localizacao",
                       "no_entidade", "id_escola"]


def stage_courses(raw: DataFrame, schools_2025: DataFrame) -> DataFrame:
    """Technical courses 2023-2025 across the two layouts.

    Old-layout rows map one to one; rows of the territory-less 2025 layout
    take their school attributes from the staged 2025 school table.
    """
    lay = _Layout(raw)
    base = raw.withColumn("_ano", F.expr(lay.int("NU_ANO_CENSO")))
    school = schools_2025.selectExpr(
        "ano AS _s_ano", "id_escola AS _s_id", *[f"{c} AS _s_{c}" for c in COURSE_SCHOOL_TAKEN]
    )
    years = ", ".join(str(y) for y in specs.COURSE_2025_LAYOUT_YEARS)
    new_layout = F.col("_ano").isin(*specs.COURSE_2025_LAYOUT_YEARS)
    joined = base.join(
        school,
        new_layout & (base["_ano"] == school["_s_ano"]) & (base["CO_ENTIDADE"] == school["_s_id"]),
        "left",
    )
    exprs = []
    for name in specs.COURSE_COLUMNS:
        if name == "ano":
            exprs.append("_ano AS ano")
            continue
        if name in specs.COURSE_COUNTS:
            old_raw = specs.COURSE_RENAMED_COUNTS_OLD_LAYOUT.get(name, name.upper())
            old = "CAST(NULL AS int)" if name in specs.COURSE_ABSENT_OLD_LAYOUT else lay.int(old_raw)
            new = "CAST(NULL AS int)" if name in specs.COURSE_ABSENT_2025_LAYOUT else lay.int(name.upper())
        elif name in specs.COURSE_TEXT:
            old = new = lay.text(name.upper())
        else:
            if name in ("tp_dependencia", "tp_localizacao"):
                old = lay.int(name.upper())
            else:
                old = lay.text(IDENTITY_RAW.get(name, name.upper()))
            new = f"_s_{name}" if name in COURSE_SCHOOL_TAKEN else "CAST(NULL AS string)"
        exprs.append(_as(f"CASE WHEN _ano IN ({years}) THEN {new} ELSE {old} END", name))
    return joined.selectExpr(*exprs)


# -------------------------------------------------------------------- exams
def stage_exam_results(raw: DataFrame) -> DataFrame:
    """Exam editions stacked: six means and 100 band percentages.

    The edition comes from the source file name. Files of a year-less edition
    get that year as a literal and no suffix-13/14 bands; later files keep only
    their own edition's rows (late rows of an earlier edition are dropped).
    """
    lay = _Layout(raw)
    yearless = ", ".join(str(y) for y in specs.YEARLESS_EDITIONS)
    year_raw = f"try_cast({_q('ANO_SAEB')} AS int)" if "ANO_SAEB" in lay.have else "CAST(NULL AS int)"
    tagged = raw.withColumn("_edition", F.regexp_extract(F.col("arquivo"), EDITION_PATTERN, 1).try_cast("int"))
    is_yearless = f"_edition IN ({yearless})"
    kept = tagged.where(f"{is_yearless} OR {year_raw} = _edition")
    year = f"CASE WHEN {is_yearless} THEN _edition ELSE {year_raw} END"
    exprs = [
        _as(year, "ano_saeb"),
        _as(f"CAST({year} AS string)", "ano_fonte"),
        _as(f"CAST({lay.text('CO_UF')} AS string)", "co_uf"),
        _as(f"CAST({lay.text('NO_UF')} AS string)", "no_uf"),
        _as(f"CAST({lay.text('CO_MUNICIPIO')} AS string)", "id_municipio"),
        _as(f"CAST({lay.text('NO_MUNICIPIO')} AS string)", "no_municipio"),
        _as(f"CAST({lay.text('DEPENDENCIA_ADM')} AS string)", "dependencia_adm"),
        _as(f"CAST({lay.text('LOCALIZACAO')} AS string)", "localizacao"),
    ]
    exprs += [_as(lay.double(m.upper(), typed=True), m) for m in specs.EXAM_MEANS]
    raw_lower = {c.lower(): c for c in lay.have}
    absent = tuple(specs.BANDS_ABSENT_IN_YEARLESS)
    for b in specs.BAND_COLUMNS:
        value = lay.double(raw_lower[b], typed=True) if b in raw_lower else "CAST(NULL AS double)"
        if b.endswith(absent):
            value = f"CASE WHEN NOT ({is_yearless}) THEN {value} END"
        exprs.append(_as(value, b))
    return kept.selectExpr(*exprs)


# ----------------------------------------------------------- IBGE and directory
def stage_gdp(raw: DataFrame) -> DataFrame:
    """GDP by municipality and year; footer and note rows give nothing."""
    kept = raw.where(F.coalesce(F.col("id_municipio").rlike(MUNICIPALITY_ID_PATTERN), F.lit(False)))
    wide = kept.select(
        "id_municipio", "nome_municipio",
        *[column_or_null(raw, f"pib_{y}", "double").try_cast("double").alias(str(y)) for y in specs.GDP_YEARS],
    )
    long = unpivot_long(wide, ["id_municipio", "nome_municipio"], [str(y) for y in specs.GDP_YEARS], "ano", "pib")
    return long.select("id_municipio", "nome_municipio", F.col("ano").cast("int").alias("ano"), "pib")


def stage_demographics(raw: DataFrame) -> DataFrame:
    """The 2022 municipal indicators, typed."""
    lay = _Layout(raw)
    exprs = []
    for name in specs.DEMOGRAPHIC_COLUMNS:
        if name in specs.DEMOGRAPHIC_INT:
            exprs.append(_as(lay.int(name), name))
        elif name in specs.DEMOGRAPHIC_DOUBLE:
            exprs.append(_as(lay.double(name), name))
        else:
            exprs.append(_as(lay.text(name), name))
    return raw.selectExpr(*exprs)


def stage_literacy(raw: DataFrame) -> DataFrame:
    """Population by municipality, race, sex, age band and literacy; suppressed
    cells stay NULL."""
    return raw.select(*specs.LITERACY_KEYS, parse_int("populacao").alias("populacao"))


def stage_directory(raw: DataFrame) -> DataFrame:
    """The municipality dimension."""
    return raw.select(
        "id_municipio",
        F.col("nome").alias("nome_municipio"),
        "id_uf", "sigla_uf", "nome_uf", "nome_regiao",
        parse_int("capital_uf").alias("capital_uf"),
        parse_int("amazonia_legal").alias("amazonia_legal"),
        "centroide",
    )


# --------------------------------------------------------- staged view of a root
# Staged table: its property below, the raw tables it is made of and how it is partitioned.
LANDINGS = {
    "land_school_census": ("school_history", ("escola_censo",), ("ano",)),
    "land_school_census_2025": ("school_2025", ("escola_2025",), ()),
    "land_enrolments_2025": ("enrolments_2025", ("matricula_2025", "escola_2025"), ()),
    "land_classes_2025": ("classes_2025", ("turma_2025", "escola_2025"), ()),
    "land_teachers_2025": ("teachers_2025", ("docente_2025", "escola_2025"), ()),
    "land_managers_2025": ("managers_2025", ("gestor_2025", "escola_2025"), ()),
    "land_technical_courses": ("courses", ("curso_tecnico", "escola_2025"), ("ano",)),
    "land_exam_results": ("exam_results", ("saeb_municipio",), ()),
    "land_gdp": ("gdp", ("pib_municipio",), ()),
    "land_demographics": ("demographics", ("censo_municipio",), ()),
    "land_literacy": ("literacy", ("alfabetizacao_detalhada",), ()),
    "land_directory": ("directory", ("municipio_diretorio",), ()),
}


class Staged:
    """Lazily staged tables of one data-set folder, each built once per job."""

    def __init__(self, spark: SparkSession, root: str):
        broadcast_by_measured_size(spark)
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root)
        self._cache: dict[str, DataFrame] = {}
        self._counts: dict[str, dict[str, int]] = {}

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def land(self, table: str, path: str | None = None) -> DataFrame:
        """Store a staged table, at ``path`` or else once for all sessions, and
        read it from there from now on. Its row-level checks are counted on the
        way."""
        if table not in self._counts:
            name, sources, partition_by = LANDINGS[table]
            columns, counts = getattr(self, name).columns, violation_counts(table)
            if path:
                stored, found = write_counted(getattr(self, name), path, counts, partition_by)
            else:
                files = [f for f in folder_signature(self.root) if any(f"/{s}.parquet" in f[0] for s in sources)]
                stored, found = stored_and_counted(
                    self.spark, table, digest(quadro.__version__, self.root, files), lambda: getattr(self, name), counts, partition_by)
            self._cache[name], self._counts[table] = stored.select(*columns), found
        return self._cache[LANDINGS[table][0]]

    def violating_cells(self) -> dict[str, int]:
        """Violating cells per row-level check over all staged tables, landed if
        they aren't yet."""
        totals: dict[str, int] = {}
        for table in LANDINGS:
            self.land(table)
            for check, cells in self._counts[table].items():
                totals[check] = totals.get(check, 0) + cells
        return totals

    @property
    def school_history(self) -> DataFrame:
        return self._get("school_history", lambda: stage_school_history(self.raw["escola_censo"]))

    @property
    def school_2025(self) -> DataFrame:
        return self._get("school_2025", lambda: stage_school_2025(self.raw["escola_2025"]))

    @property
    def enrolments_2025(self) -> DataFrame:
        return self._get("enrolments_2025", lambda: stage_satellite_2025(
            self.raw["matricula_2025"], self.school_2025, specs.ENROLMENT_2025_COUNTS))

    @property
    def classes_2025(self) -> DataFrame:
        return self._get("classes_2025", lambda: stage_satellite_2025(
            self.raw["turma_2025"], self.school_2025, specs.CLASS_2025_COUNTS))

    @property
    def teachers_2025(self) -> DataFrame:
        return self._get("teachers_2025", lambda: stage_satellite_2025(
            self.raw["docente_2025"], self.school_2025, specs.TEACHER_2025_COUNTS))

    @property
    def managers_2025(self) -> DataFrame:
        return self._get("managers_2025", lambda: stage_satellite_2025(
            self.raw["gestor_2025"], self.school_2025, specs.MANAGER_2025_COUNTS))

    def counts_2025(self) -> list[DataFrame]:
        """Enrolment, class, teacher and manager counts without territory."""
        return [type_counts_2025(self.raw[table], counts) for table, counts in (
            ("matricula_2025", specs.ENROLMENT_2025_COUNTS), ("turma_2025", specs.CLASS_2025_COUNTS),
            ("docente_2025", specs.TEACHER_2025_COUNTS), ("gestor_2025", specs.MANAGER_2025_COUNTS))]

    @property
    def courses(self) -> DataFrame:
        return self._get("courses", lambda: stage_courses(self.raw["curso_tecnico"], self.school_2025))

    @property
    def exam_results(self) -> DataFrame:
        return self._get("exam_results", lambda: stage_exam_results(self.raw["saeb_municipio"]))

    @property
    def gdp(self) -> DataFrame:
        return self._get("gdp", lambda: stage_gdp(self.raw["pib_municipio"]))

    @property
    def demographics(self) -> DataFrame:
        return self._get("demographics", lambda: stage_demographics(self.raw["censo_municipio"]))

    @property
    def literacy(self) -> DataFrame:
        return self._get("literacy", lambda: stage_literacy(self.raw["alfabetizacao_detalhada"]))

    @property
    def directory(self) -> DataFrame:
        return self._get("directory", lambda: stage_directory(self.raw["municipio_diretorio"]))


# ------------------------------------------------------------- landing jobs
def land_school_census(spark: SparkSession, root: str) -> DataFrame:
    """Type and stack the 2019-2024 school census; written partitioned by year."""
    return persist_run_table(Staged(spark, root).school_history, "land_school_census", ["ano"])


def land_school_census_2025(spark: SparkSession, root: str) -> DataFrame:
    """Type the 2025 school file and rebuild the older stage flags."""
    return persist_run_table(Staged(spark, root).school_2025, "land_school_census_2025")


def land_enrolments_2025(spark: SparkSession, root: str) -> DataFrame:
    """Type the 2025 enrolment counts and attach each school's territory."""
    return persist_run_table(Staged(spark, root).enrolments_2025, "land_enrolments_2025")


def land_classes_2025(spark: SparkSession, root: str) -> DataFrame:
    """Type the 2025 class counts and attach each school's territory."""
    return persist_run_table(Staged(spark, root).classes_2025, "land_classes_2025")


def land_teachers_2025(spark: SparkSession, root: str) -> DataFrame:
    """Type the 2025 teacher counts and attach each school's territory."""
    return persist_run_table(Staged(spark, root).teachers_2025, "land_teachers_2025")


def land_managers_2025(spark: SparkSession, root: str) -> DataFrame:
    """Type the 2025 manager counts and attach each school's territory."""
    return persist_run_table(Staged(spark, root).managers_2025, "land_managers_2025")


def land_technical_courses(spark: SparkSession, root: str) -> DataFrame:
    """Type the 2023-2025 technical courses; written partitioned by year."""
    return persist_run_table(Staged(spark, root).courses, "land_technical_courses", ["ano"])


def land_exam_results(spark: SparkSession, root: str) -> DataFrame:
    """Stack the exam editions into one typed table."""
    return persist_run_table(Staged(spark, root).exam_results, "land_exam_results")


def land_gdp(spark: SparkSession, root: str) -> DataFrame:
    """Unpivot municipal GDP to one row per municipality and year."""
    return persist_run_table(Staged(spark, root).gdp, "land_gdp")


def land_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Type the 2022 municipal demographic indicators."""
    return persist_run_table(Staged(spark, root).demographics, "land_demographics")


def land_literacy(spark: SparkSession, root: str) -> DataFrame:
    """Type the 2022 literacy population table."""
    return persist_run_table(Staged(spark, root).literacy, "land_literacy")


def land_directory(spark: SparkSession, root: str) -> DataFrame:
    """Type the municipality directory."""
    return persist_run_table(Staged(spark, root).directory, "land_directory")
