"""A hand-built miniature data set (raw layouts, invented values) for
hand-computed expectations. Census and IBGE cells are text, as delivered."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from quadro.plans import specs

DIRECTORY = ["id_municipio", "nome", "id_uf", "sigla_uf", "nome_uf", "nome_regiao", "centroide", "capital_uf",
             "amazonia_legal"]
SCHOOL_ID = ["NU_ANO_CENSO", "CO_UF", "SG_UF", "NO_UF", "CO_MUNICIPIO", "NO_MUNICIPIO", "CO_ENTIDADE", "NO_ENTIDADE",
             "TP_DEPENDENCIA", "TP_LOCALIZACAO"]


def _text_table(spark: SparkSession, columns: list[str], rows: list[dict]):
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in columns))


def write_dataset(spark: SparkSession, tables: dict[str, object]) -> str:
    root = tempfile.mkdtemp(prefix="run-mini-")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def school_row(year, muni, school, **cells):
    base = {"NU_ANO_CENSO": str(year), "CO_UF": muni[:2], "SG_UF": "AA", "NO_UF": "Estado", "CO_MUNICIPIO": muni,
            "NO_MUNICIPIO": "Cidade", "CO_ENTIDADE": school, "NO_ENTIDADE": f"Escola {school}",
            "TP_DEPENDENCIA": "2", "TP_LOCALIZACAO": "1"}
    base.update({k: (None if v is None else str(v)) for k, v in cells.items()})
    return base


HISTORY_COLUMNS = SCHOOL_ID + [c.upper() for c in specs.SCHOOL_HISTORY_COLUMNS
                               if c.startswith(("in_", "qt_", "tp_")) and c != "in_bas"
                               and c.upper() not in SCHOOL_ID]
SCHOOL_2025_COLUMNS = SCHOOL_ID + [c.upper() for c in specs.SCHOOL_2025_COLUMNS
                                   if c.startswith(("in_", "qt_", "tp_")) and c.upper() not in SCHOOL_ID
                                   and c not in ("in_inf", "in_fund", "in_med", "in_eja", "in_prof", "in_bas",
                                                 "in_med_padronizado")]
EXAM_COLUMNS = ["arquivo", "ANO_SAEB", "CO_UF", "NO_UF", "CO_MUNICIPIO", "NO_MUNICIPIO", "DEPENDENCIA_ADM",
                "LOCALIZACAO", "MEDIA_5_LP", "MEDIA_5_MT", "MEDIA_9_LP", "MEDIA_9_MT", "MEDIA_12_LP", "MEDIA_12_MT"] + [
    f"nivel_{n}_{s.upper()}" for s, top in specs.BAND_LEVELS.items() for n in range(top + 1)]
COURSE_COLUMNS = SCHOOL_ID + ["ID_AREA_CURSO_PROFISSIONAL", "NO_AREA_CURSO_PROFISSIONAL", "CO_CURSO_EDUC_PROFISSIONAL",
                              "NO_CURSO_EDUC_PROFISSIONAL", "QT_CURSO_TEC", "QT_CURSO_TEC_CT", "QT_CURSO_TEC_NM",
                              "QT_CURSO_TEC_CONC", "QT_CURSO_TEC_SUBS", "QT_CURSO_TEC_EJA", "QT_CURSO_TEC_IFTP",
                              "QT_CURSO_TEC_IFTP_CT", "QT_MAT_CURSO_TEC", "QT_MAT_CURSO_TEC_CT", "QT_MAT_CURSO_TEC_NM",
                              "QT_MAT_CURSO_TEC_CONC", "QT_MAT_CURSO_TEC_IFTP", "QT_MAT_CURSO_TEC_IFTP_CT",
                              "QT_MAT_CURSO_TEC_SUBS", "QT_MAT_CURSO_TEC_EJA", "QT_MAT_TEC_SUBS", "QT_MAT_TEC_EJA"]


def exam_row(edition, year, muni, lp, mt, network="Total - Federal, Estadual e Municipal", location="Total", **bands):
    row = {c: None for c in EXAM_COLUMNS}
    row.update({"arquivo": f"resultados_municipios_{edition}.csv", "ANO_SAEB": year, "CO_MUNICIPIO": muni,
                "CO_UF": muni[:2], "NO_UF": "Estado", "NO_MUNICIPIO": "Cidade", "DEPENDENCIA_ADM": network,
                "LOCALIZACAO": location, "MEDIA_12_LP": lp, "MEDIA_12_MT": mt})
    row.update(bands)
    return row


def exam_table(spark, rows):
    types = ["arquivo string", "ANO_SAEB int"] + [f"`{c}` string" for c in EXAM_COLUMNS[2:8]] + [
        f"`{c}` double" for c in EXAM_COLUMNS[8:]]
    return spark.createDataFrame([tuple(r[c] for c in EXAM_COLUMNS) for r in rows], ", ".join(types))


def gdp_table(spark, rows):
    return spark.createDataFrame(rows, "id_municipio string, nome_municipio string, pib_2019 double, pib_2020 double, "
                                       "pib_2021 double, pib_2022 double, pib_2023 double")
