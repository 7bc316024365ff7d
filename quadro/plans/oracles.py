"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can
state, written independently of the Spark code from each query's definition.

Each constant runs over the raw tables registered as views under their own
names. Tests compare the Spark query with it; it is never used to compute a
result. Integer text parses with ``TRY_CAST(TRIM(x) AS INTEGER)``, which in
DuckDB rounds '2.5' to 3 as the staging parser does.
"""

# Exam rows of the staged table: year from the file name for the year-less
# edition, otherwise only rows of the file's own edition.
_EXAM_ROWS = """
    SELECT *,
           CAST(regexp_extract(arquivo, '(20[0-9]{2})', 1) AS INTEGER) AS _edicao
    FROM saeb_municipio
"""
_EXAM_STAGED = f"""
    SELECT CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS ano_saeb,
           CO_MUNICIPIO AS id_municipio, DEPENDENCIA_ADM AS dependencia_adm, LOCALIZACAO AS localizacao,
           MEDIA_12_LP AS media_12_lp, MEDIA_12_MT AS media_12_mt
    FROM ({_EXAM_ROWS}) r
    WHERE _edicao = 2019 OR ANO_SAEB = _edicao
"""
_SCORES = f"""
    SELECT id_municipio, ano_saeb AS ano, (media_12_lp + media_12_mt) / 2.0 AS score
    FROM ({_EXAM_STAGED}) e
    WHERE dependencia_adm = 'Total - Federal, Estadual e Municipal' AND localizacao = 'Total'
"""
_SCHOOLS = """
    SELECT CO_MUNICIPIO AS id_municipio, CO_ENTIDADE AS id_escola,
           TRY_CAST(TRIM(NU_ANO_CENSO) AS INTEGER) AS ano,
           TRY_CAST(TRIM(IN_MED) AS INTEGER) AS in_med,
           TRY_CAST(TRIM(IN_PROF_TEC) AS INTEGER) AS in_prof_tec,
           TRY_CAST(TRIM(IN_INTERNET_APRENDIZAGEM) AS INTEGER) AS in_internet_aprendizagem,
           TRY_CAST(TRIM(IN_BIBLIOTECA) AS INTEGER) AS in_biblioteca,
           TRY_CAST(TRIM(IN_LABORATORIO_CIENCIAS) AS INTEGER) AS in_laboratorio_ciencias,
           TRY_CAST(TRIM(QT_MAT_MED) AS INTEGER) AS qt_mat_med,
           TRY_CAST(TRIM(QT_MAT_MED_INT) AS INTEGER) AS qt_mat_med_int,
           TRY_CAST(TRIM(QT_MAT_PROF_TEC) AS INTEGER) AS qt_mat_prof_tec
    FROM escola_censo
"""
_GDP_2023 = """
    SELECT id_municipio, max(pib_2023) AS pib
    FROM pib_municipio
    WHERE regexp_full_match(id_municipio, '[0-9]{7}')
    GROUP BY id_municipio
"""
_DEMOGRAPHICS = """
    SELECT id_municipio, TRY_CAST(TRIM(populacao) AS INTEGER) AS populacao,
           TRY_CAST(TRIM(taxa_alfabetizacao) AS DOUBLE) AS taxa_alfabetizacao
    FROM censo_municipio
"""

FULLTIME_CHANGE_SQL = f"""
WITH sc AS (
    SELECT id_municipio,
           max(CASE WHEN ano = 2019 THEN score END) AS s19,
           max(CASE WHEN ano = 2023 THEN score END) AS s23
    FROM ({_SCORES}) x GROUP BY id_municipio
), sh AS (
    SELECT id_municipio,
           sum(CASE WHEN ano = 2019 THEN coalesce(qt_mat_med_int, 0) ELSE 0 END) AS i19,
           sum(CASE WHEN ano = 2019 THEN coalesce(qt_mat_med, 0) ELSE 0 END) AS m19,
           sum(CASE WHEN ano = 2023 THEN coalesce(qt_mat_med_int, 0) ELSE 0 END) AS i23,
           sum(CASE WHEN ano = 2023 THEN coalesce(qt_mat_med, 0) ELSE 0 END) AS m23
    FROM ({_SCHOOLS}) s GROUP BY id_municipio
)
SELECT d.id_municipio, d.nome AS nome_municipio, d.sigla_uf, d.nome_regiao,
       sc.s19 AS media_saeb_2019, sc.s23 AS media_saeb_2023, sc.s23 - sc.s19 AS delta_saeb_2019_2023,
       sh.i19::DOUBLE / sh.m19 AS prop_mat_em_integral_2019,
       sh.i23::DOUBLE / sh.m23 AS prop_mat_em_integral_2023,
       sh.i23::DOUBLE / sh.m23 - sh.i19::DOUBLE / sh.m19 AS delta_prop_mat_em_integral_2019_2023,
       CASE WHEN dm.populacao > 0 AND g.pib IS NOT NULL THEN g.pib / dm.populacao END AS pib_per_capita_2023,
       dm.taxa_alfabetizacao AS taxa_alfabetizacao_2023
FROM municipio_diretorio d
JOIN sc ON sc.id_municipio = d.id_municipio
JOIN sh ON sh.id_municipio = d.id_municipio
LEFT JOIN ({_GDP_2023}) g ON g.id_municipio = d.id_municipio
LEFT JOIN ({_DEMOGRAPHICS}) dm ON dm.id_municipio = d.id_municipio
WHERE sc.s19 IS NOT NULL AND sc.s23 IS NOT NULL AND sh.m19 > 0 AND sh.m23 > 0
ORDER BY d.id_municipio
"""

STRUCTURE_CHANGE_SQL = f"""
WITH sc AS (
    SELECT id_municipio, ano, max(score) AS score FROM ({_SCORES}) x GROUP BY id_municipio, ano
), rows_ AS (
    SELECT s.*, sc.score
    FROM ({_SCHOOLS}) s
    JOIN sc ON sc.id_municipio = s.id_municipio AND sc.ano = s.ano
    WHERE s.ano IN (2019, 2023) AND s.in_med = 1 AND sc.score IS NOT NULL
      AND s.id_municipio IN (SELECT id_municipio FROM municipio_diretorio)
), per AS (
    SELECT id_municipio, ano, count(*) AS n, max(score) AS score,
           avg(CASE WHEN qt_mat_med > 0 AND qt_mat_med_int > 0 THEN 1.0 ELSE 0.0 END) AS p_int,
           avg(CASE WHEN in_prof_tec = 1 THEN 1.0 ELSE 0.0 END) AS p_tec,
           avg(CASE WHEN in_internet_aprendizagem = 1 THEN 1.0 ELSE 0.0 END) AS p_net,
           avg(CASE WHEN in_biblioteca = 1 THEN 1.0 ELSE 0.0 END) AS p_bib,
           avg(CASE WHEN in_laboratorio_ciencias = 1 THEN 1.0 ELSE 0.0 END) AS p_lab
    FROM rows_ GROUP BY id_municipio, ano
)
SELECT d.id_municipio, d.nome AS nome_municipio, d.sigla_uf, d.nome_regiao,
       b.score - a.score AS delta_saeb_2019_2023,
       b.p_int - a.p_int AS delta_prop_escolas_integral,
       b.p_tec - a.p_tec AS delta_prop_escolas_prof_tec,
       b.p_net - a.p_net AS delta_prop_internet_aprendizagem,
       b.p_bib - a.p_bib AS delta_prop_biblioteca,
       b.p_lab - a.p_lab AS delta_prop_lab_ciencias
FROM municipio_diretorio d
JOIN per a ON a.id_municipio = d.id_municipio AND a.ano = 2019
JOIN per b ON b.id_municipio = d.id_municipio AND b.ano = 2023
ORDER BY d.id_municipio
"""

PANEL_COVERAGE_SQL = f"""
WITH years AS (SELECT range AS ano FROM range(2019, 2026)),
spine AS (SELECT d.id_municipio, y.ano FROM municipio_diretorio d, years y),
gdp AS (
    SELECT id_municipio, ano, count(*) AS g FROM (
        SELECT id_municipio, 2019 AS ano FROM pib_municipio WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')
        UNION ALL SELECT id_municipio, 2020 FROM pib_municipio WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')
        UNION ALL SELECT id_municipio, 2021 FROM pib_municipio WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')
        UNION ALL SELECT id_municipio, 2022 FROM pib_municipio WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')
        UNION ALL SELECT id_municipio, 2023 FROM pib_municipio WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')
    ) x GROUP BY id_municipio, ano
),
cyc AS (
    SELECT id_municipio, ano, count(*) AS k FROM (
        SELECT id_municipio, ano FROM ({_SCORES}) a
        UNION ALL SELECT id_municipio, ano + 1 FROM ({_SCORES}) b WHERE ano + 1 <= 2024
    ) x GROUP BY id_municipio, ano
)
SELECT sum(greatest(coalesce(g.g, 0), 1) * greatest(coalesce(c.k, 0), 1))::BIGINT AS linhas,
       count(DISTINCT s.id_municipio)::BIGINT AS municipios,
       count(DISTINCT s.ano)::BIGINT AS anos,
       sum(CASE WHEN c.k > 0 THEN greatest(coalesce(g.g, 0), 1) * c.k ELSE 0 END)::BIGINT AS linhas_com_saeb
FROM spine s
LEFT JOIN gdp g ON g.id_municipio = s.id_municipio AND g.ano = s.ano
LEFT JOIN cyc c ON c.id_municipio = s.id_municipio AND c.ano = s.ano
"""

LAND_GDP_SQL = """
SELECT id_municipio, nome_municipio, ano, pib FROM (
    SELECT id_municipio, nome_municipio, 2019 AS ano, pib_2019 AS pib FROM pib_municipio
    UNION ALL SELECT id_municipio, nome_municipio, 2020, pib_2020 FROM pib_municipio
    UNION ALL SELECT id_municipio, nome_municipio, 2021, pib_2021 FROM pib_municipio
    UNION ALL SELECT id_municipio, nome_municipio, 2022, pib_2022 FROM pib_municipio
    UNION ALL SELECT id_municipio, nome_municipio, 2023, pib_2023 FROM pib_municipio
) x WHERE regexp_full_match(id_municipio, '[0-9]{7}')
"""

LAND_DIRECTORY_SQL = """
SELECT id_municipio, nome AS nome_municipio, id_uf, sigla_uf, nome_uf, nome_regiao,
       TRY_CAST(TRIM(capital_uf) AS INTEGER) AS capital_uf,
       TRY_CAST(TRIM(amazonia_legal) AS INTEGER) AS amazonia_legal, centroide
FROM municipio_diretorio
"""

LAND_LITERACY_SQL = """
SELECT id_municipio, cor_raca, sexo, grupo_idade, alfabetizacao,
       TRY_CAST(TRIM(populacao) AS INTEGER) AS populacao
FROM alfabetizacao_detalhada
"""

CHECK_BAND_RANGES_SQL = f"""
WITH staged AS (
    SELECT CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS ano_saeb, *
    FROM ({_EXAM_ROWS}) r WHERE _edicao = 2019 OR ANO_SAEB = _edicao
), long AS (
    UNPIVOT (SELECT ano_saeb, CO_MUNICIPIO AS id_municipio, DEPENDENCIA_ADM AS dependencia_adm,
                    LOCALIZACAO AS localizacao, COLUMNS('^nivel_'), _edicao FROM staged)
    ON COLUMNS('^nivel_') INTO NAME coluna VALUE valor
)
SELECT ano_saeb, id_municipio, dependencia_adm, localizacao, lower(coluna) AS coluna, valor
FROM long
WHERE (valor < 0 OR valor > 100)
  AND NOT (_edicao = 2019 AND regexp_matches(lower(coluna), '(lp|mt)1[34]$'))
"""

PREVIEW_ROWS_SQL = """
SELECT NU_ANO_CENSO, CO_ENTIDADE, NO_ENTIDADE, CO_MUNICIPIO
FROM escola_censo
ORDER BY NU_ANO_CENSO ASC NULLS FIRST, CO_ENTIDADE ASC NULLS FIRST, NO_ENTIDADE ASC NULLS FIRST,
         CO_MUNICIPIO ASC NULLS FIRST
LIMIT 20
"""

SCHOOL_MEMBERSHIP_EDGES_SQL = """
SELECT DISTINCT id_escola, id_municipio FROM (
    SELECT CO_ENTIDADE AS id_escola, CO_MUNICIPIO AS id_municipio FROM escola_censo
    UNION ALL SELECT CO_ENTIDADE, CO_MUNICIPIO FROM escola_2025
) x
WHERE id_escola IS NOT NULL AND id_municipio IS NOT NULL
  AND id_municipio IN (SELECT id_municipio FROM municipio_diretorio)
"""

KEY_PROFILE_SQL = """
WITH k AS (
    SELECT 'escola_censo' AS tabela, 'NU_ANO_CENSO, CO_ENTIDADE' AS colunas_chave,
           coalesce(trim(NU_ANO_CENSO), '') || chr(31) || coalesce(trim(CO_ENTIDADE), '') AS chave FROM escola_censo
    UNION ALL SELECT 'escola_2025', 'CO_ENTIDADE', coalesce(trim(CO_ENTIDADE), '') FROM escola_2025
    UNION ALL SELECT 'matricula_2025', 'CO_ENTIDADE', coalesce(trim(CO_ENTIDADE), '') FROM matricula_2025
    UNION ALL SELECT 'saeb_municipio', 'arquivo, ANO_SAEB, CO_MUNICIPIO, DEPENDENCIA_ADM, LOCALIZACAO',
           coalesce(trim(arquivo), '') || chr(31) || coalesce(CAST(ANO_SAEB AS VARCHAR), '') || chr(31)
           || coalesce(trim(CO_MUNICIPIO), '') || chr(31) || coalesce(trim(DEPENDENCIA_ADM), '') || chr(31)
           || coalesce(trim(LOCALIZACAO), '')
    FROM saeb_municipio
), per AS (SELECT tabela, colunas_chave, chave, count(*) AS n FROM k GROUP BY ALL)
SELECT tabela, colunas_chave, sum(n)::BIGINT AS linhas, count(*)::BIGINT AS chaves_distintas,
       count(*) FILTER (WHERE n > 1)::BIGINT AS chaves_duplicadas,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS linhas_em_chaves_duplicadas
FROM per GROUP BY tabela, colunas_chave
"""

CODE_SHAPE_SUMMARY_SQL = """
WITH v AS (
    SELECT 'escola_censo' AS tabela, 'CO_MUNICIPIO' AS coluna, trim(CO_MUNICIPIO) AS valor FROM escola_censo
    UNION ALL SELECT 'escola_censo', 'CO_ENTIDADE', trim(CO_ENTIDADE) FROM escola_censo
    UNION ALL SELECT 'saeb_municipio', 'CO_MUNICIPIO', trim(CO_MUNICIPIO) FROM saeb_municipio
)
SELECT tabela, coluna, count(*)::BIGINT AS n_linhas, count(DISTINCT valor)::BIGINT AS n_codigos,
       min(length(valor))::INTEGER AS menor_tamanho, max(length(valor))::INTEGER AS maior_tamanho,
       min(valor) AS menor_codigo, max(valor) AS maior_codigo
FROM v WHERE valor IS NOT NULL AND valor <> '' GROUP BY tabela, coluna
"""

HISTOGRAM_SQL = """
WITH v AS (
    SELECT CAST(NU_ANO_CENSO AS VARCHAR) AS grupo,
           TRY_CAST(replace(trim(QT_MAT_MED), ',', '.') AS DOUBLE) AS x
    FROM escola_censo
), kept AS (SELECT * FROM v WHERE x IS NOT NULL),
span AS (SELECT min(x) AS lo, max(x) AS hi FROM kept),
binned AS (
    SELECT grupo, lo, hi,
           CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 40)) AS INTEGER) + 1, 40) END AS bin
    FROM kept, span
)
SELECT grupo, bin::INTEGER AS bin, min(lo) + (bin - 1) * ((min(hi) - min(lo)) / 40) AS limite_inferior,
       min(lo) + bin * ((min(hi) - min(lo)) / 40) AS limite_superior, count(*)::BIGINT AS n
FROM binned GROUP BY grupo, bin ORDER BY grupo, bin
"""

NULL_SUMMARY_SQL = """
WITH nn AS (SELECT count(*) - count(COLUMNS(*)) FROM escola_censo),
long AS (UNPIVOT nn ON COLUMNS(*) INTO NAME coluna VALUE nulos),
r AS (SELECT count(*) AS n FROM escola_censo)
SELECT coluna, nulos::BIGINT AS nulos, round_even(100.0 * nulos / r.n, 2)::DOUBLE AS percentual
FROM long, r
ORDER BY nulos DESC, coluna
LIMIT 15
"""

_COURSE_ROLLUP_2023 = """
    SELECT TRY_CAST(TRIM(NU_ANO_CENSO) AS INTEGER) AS ano, CO_ENTIDADE AS id_escola, CO_MUNICIPIO AS id_municipio,
           CASE WHEN sum(coalesce(TRY_CAST(TRIM(QT_CURSO_TEC) AS INTEGER), 0)) > 0
                  OR sum(coalesce(TRY_CAST(TRIM(QT_MAT_CURSO_TEC) AS INTEGER), 0)) > 0 THEN 1 ELSE 0 END AS t,
           CASE WHEN sum(coalesce(TRY_CAST(TRIM(QT_CURSO_TEC_NM) AS INTEGER), 0)) > 0 THEN 1 ELSE 0 END AS tn
    FROM curso_tecnico
    WHERE TRY_CAST(TRIM(NU_ANO_CENSO) AS INTEGER) = 2023 AND CO_MUNICIPIO IS NOT NULL AND CO_ENTIDADE IS NOT NULL
    GROUP BY TRY_CAST(TRIM(NU_ANO_CENSO) AS INTEGER), CO_UF, SG_UF, NO_UF, CO_MUNICIPIO, NO_MUNICIPIO,
             TRY_CAST(TRIM(TP_DEPENDENCIA) AS INTEGER), TRY_CAST(TRIM(TP_LOCALIZACAO) AS INTEGER), CO_ENTIDADE,
             NO_ENTIDADE
"""

COEXISTENCE_SQL = f"""
WITH rows_ AS (
    SELECT s.id_municipio, r.t, r.tn
    FROM ({_SCHOOLS}) s
    LEFT JOIN ({_COURSE_ROLLUP_2023}) r
           ON r.ano = s.ano AND r.id_escola = s.id_escola AND r.id_municipio = s.id_municipio
    WHERE s.ano = 2023 AND s.in_med = 1
), exam AS (
    SELECT id_municipio, score FROM ({_SCORES}) x WHERE ano = 2023 AND score IS NOT NULL
), gdp AS (
    SELECT id_municipio, pib_2023 AS pib FROM pib_municipio WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')
)
SELECT d.id_municipio, d.nome AS nome_municipio, d.sigla_uf, d.nome_regiao,
       count(*)::BIGINT AS escolas_em,
       sum(coalesce(x.t, 0))::BIGINT AS escolas_em_com_tecnico,
       sum(coalesce(x.tn, 0))::BIGINT AS escolas_em_com_tecnico_nem,
       sum(coalesce(x.t, 0))::DOUBLE / count(*) AS prop_escolas_em_com_tecnico,
       sum(coalesce(x.tn, 0))::DOUBLE / count(*) AS prop_escolas_em_com_tecnico_nem,
       max(e.score) AS media_saeb_2023, max(g.pib) AS pib, max(dm.taxa_alfabetizacao) AS taxa_alfabetizacao
FROM municipio_diretorio d
JOIN exam e ON e.id_municipio = d.id_municipio
JOIN rows_ x ON x.id_municipio = d.id_municipio
LEFT JOIN gdp g ON g.id_municipio = d.id_municipio
LEFT JOIN ({_DEMOGRAPHICS}) dm ON dm.id_municipio = d.id_municipio
GROUP BY d.id_municipio, d.nome, d.sigla_uf, d.nome_regiao
ORDER BY d.id_municipio
"""

CONTEXT_SNAPSHOT_SQL = f"""
WITH slice AS (
    SELECT id_municipio, ano, score,
           score - lag(score) OVER (PARTITION BY id_municipio ORDER BY ano) AS delta
    FROM ({_SCORES}) x
), exam AS (SELECT * FROM slice WHERE ano = 2023 AND score IS NOT NULL),
gdp AS (SELECT id_municipio, pib_2023 AS pib FROM pib_municipio WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')),
sch AS (
    SELECT id_municipio,
           count(*) FILTER (WHERE in_med = 1)::BIGINT AS qt_escolas_em,
           sum(coalesce(qt_mat_med, 0))::BIGINT AS qt_mat_med,
           sum(coalesce(qt_mat_med_int, 0))::BIGINT AS qt_int,
           sum(coalesce(qt_mat_prof_tec, 0))::BIGINT AS qt_mat_prof_tec
    FROM ({_SCHOOLS}) s WHERE ano = 2023 GROUP BY id_municipio
)
SELECT d.id_municipio, d.nome AS nome_municipio, d.sigla_uf, d.nome_regiao,
       sch.qt_escolas_em, sch.qt_mat_med,
       CASE WHEN sch.qt_mat_med > 0 THEN sch.qt_int::DOUBLE / sch.qt_mat_med END AS prop_mat_em_integral,
       sch.qt_mat_prof_tec, e.score AS media_saeb_2023, e.delta AS delta_saeb_2021_2023,
       g.pib / dm.populacao AS pib_per_capita, dm.taxa_alfabetizacao
FROM municipio_diretorio d
JOIN exam e ON e.id_municipio = d.id_municipio
JOIN ({_DEMOGRAPHICS}) dm ON dm.id_municipio = d.id_municipio
JOIN gdp g ON g.id_municipio = d.id_municipio
LEFT JOIN sch ON sch.id_municipio = d.id_municipio
WHERE g.pib IS NOT NULL AND dm.populacao > 0 AND dm.taxa_alfabetizacao IS NOT NULL
ORDER BY d.id_municipio
"""

# White space trimmed by the profiles (Java's \s set).
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

NUMERIC_PROFILE_SQL = f"""
WITH v AS (
    SELECT 'escola_censo' AS tabela, 'QT_MAT_BAS' AS coluna,
           TRY_CAST(replace(trim(QT_MAT_BAS, {_WS}), ',', '.') AS DOUBLE) AS x FROM escola_censo
    UNION ALL SELECT 'escola_censo', 'QT_MAT_MED', TRY_CAST(replace(trim(QT_MAT_MED, {_WS}), ',', '.') AS DOUBLE) FROM escola_censo
    UNION ALL SELECT 'escola_censo', 'QT_MAT_MED_INT', TRY_CAST(replace(trim(QT_MAT_MED_INT, {_WS}), ',', '.') AS DOUBLE) FROM escola_censo
    UNION ALL SELECT 'escola_censo', 'QT_SALAS_UTILIZADAS', TRY_CAST(replace(trim(QT_SALAS_UTILIZADAS, {_WS}), ',', '.') AS DOUBLE) FROM escola_censo
    UNION ALL SELECT 'escola_censo', 'QT_DOC_BAS', TRY_CAST(replace(trim(QT_DOC_BAS, {_WS}), ',', '.') AS DOUBLE) FROM escola_censo
    UNION ALL SELECT 'saeb_municipio', 'MEDIA_12_LP', MEDIA_12_LP FROM saeb_municipio
    UNION ALL SELECT 'saeb_municipio', 'MEDIA_12_MT', MEDIA_12_MT FROM saeb_municipio
)
SELECT tabela, coluna, count(x)::BIGINT AS n, avg(x) AS media,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS desvio, min(x) AS minimo,
       quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS maximo, (count(*) - count(x))::DOUBLE / count(*) AS fracao_ausente
FROM v GROUP BY tabela, coluna
"""

VALUE_COUNTS_SQL = f"""
WITH v AS (
    SELECT 'SG_UF' AS coluna, coalesce(trim(SG_UF, {_WS}), '') AS valor FROM escola_censo
    UNION ALL SELECT 'CO_MUNICIPIO', coalesce(trim(CO_MUNICIPIO, {_WS}), '') FROM escola_censo
    UNION ALL SELECT 'TP_DEPENDENCIA', coalesce(trim(TP_DEPENDENCIA, {_WS}), '') FROM escola_censo
    UNION ALL SELECT 'QT_SALAS_UTILIZADAS', coalesce(trim(QT_SALAS_UTILIZADAS, {_WS}), '') FROM escola_censo
), c AS (SELECT coluna, valor, count(*)::BIGINT AS n FROM v GROUP BY coluna, valor),
r AS (SELECT *, row_number() OVER (PARTITION BY coluna ORDER BY n DESC, valor) AS rk FROM c)
SELECT coluna, valor, n FROM r WHERE rk <= 30
"""

COLUMN_PROFILE_SQL = f"""
WITH long AS (
    SELECT coluna, valor FROM escola_censo UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
), t AS (SELECT coluna, coalesce(trim(valor, {_WS}), '') AS v FROM long)
SELECT coluna, count(*)::BIGINT AS linhas, count(*) FILTER (WHERE v = '')::BIGINT AS vazios,
       (count(*) FILTER (WHERE v = ''))::DOUBLE / count(*) AS fracao_vazios,
       count(DISTINCT v) FILTER (WHERE v <> '')::BIGINT AS distintos,
       min(v) FILTER (WHERE v <> '') AS minimo, max(v) FILTER (WHERE v <> '') AS maximo
FROM t GROUP BY coluna
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH hist AS (SELECT TRY_CAST(TRIM(NU_ANO_CENSO) AS INTEGER) AS ano, CO_ENTIDADE AS id_escola FROM escola_censo),
s25 AS (SELECT TRY_CAST(TRIM(NU_ANO_CENSO) AS INTEGER) AS ano, CO_ENTIDADE AS id_escola FROM escola_2025),
ex AS (
    SELECT CASE WHEN e = 2019 THEN 2019 ELSE ANO_SAEB END AS ano_saeb, CO_MUNICIPIO AS id_municipio,
           DEPENDENCIA_ADM AS d, LOCALIZACAO AS l
    FROM (SELECT *, CAST(regexp_extract(arquivo, '(20[0-9]{2})', 1) AS INTEGER) AS e FROM saeb_municipio) r
    WHERE e = 2019 OR ANO_SAEB = e
),
cur AS (
    SELECT TRY_CAST(TRIM(c.NU_ANO_CENSO) AS INTEGER) AS ano,
           CASE WHEN TRY_CAST(TRIM(c.NU_ANO_CENSO) AS INTEGER) = 2025 THEN s.CO_ENTIDADE ELSE c.CO_ENTIDADE END AS id_escola,
           c.ID_AREA_CURSO_PROFISSIONAL AS a, c.CO_CURSO_EDUC_PROFISSIONAL AS k
    FROM curso_tecnico c
    LEFT JOIN escola_2025 s ON TRY_CAST(TRIM(c.NU_ANO_CENSO) AS INTEGER) = 2025
         AND TRY_CAST(TRIM(s.NU_ANO_CENSO) AS INTEGER) = 2025 AND s.CO_ENTIDADE = c.CO_ENTIDADE
),
gdp AS (
    SELECT id_municipio, y AS ano FROM pib_municipio, (SELECT range AS y FROM range(2019, 2024)) yy
    WHERE regexp_full_match(id_municipio, '[0-9]{7}')
),
k AS (
    SELECT 'land_school_census' AS tabela, coalesce(CAST(ano AS VARCHAR), '\\N') || '|' || coalesce(id_escola, '\\N') AS chave FROM hist
    UNION ALL SELECT 'land_school_census_2025', coalesce(CAST(ano AS VARCHAR), '\\N') || '|' || coalesce(id_escola, '\\N') FROM s25
    UNION ALL SELECT 'land_exam_results', concat_ws('|', coalesce(CAST(ano_saeb AS VARCHAR), '\\N'), coalesce(id_municipio, '\\N'),
                     coalesce(d, '\\N'), coalesce(l, '\\N')) FROM ex
    UNION ALL SELECT 'land_technical_courses', concat_ws('|', coalesce(CAST(ano AS VARCHAR), '\\N'), coalesce(id_escola, '\\N'),
                     coalesce(a, '\\N'), coalesce(k, '\\N')) FROM cur
    UNION ALL SELECT 'land_directory', coalesce(id_municipio, '\\N') FROM municipio_diretorio
    UNION ALL SELECT 'land_gdp', id_municipio || '|' || CAST(ano AS VARCHAR) FROM gdp
)
SELECT tabela, chave, count(*)::BIGINT AS n FROM k GROUP BY tabela, chave HAVING count(*) > 1
"""

GRAPH_FULLTIME_CHANGE_SQL = f"""
SELECT id_municipio, nome_municipio, sigla_uf, nome_regiao, media_saeb_2019 AS saeb_2019,
       media_saeb_2023 AS saeb_2023, delta_saeb_2019_2023, prop_mat_em_integral_2019 AS integral_2019,
       prop_mat_em_integral_2023 AS integral_2023, delta_prop_mat_em_integral_2019_2023, pib_per_capita_2023,
       taxa_alfabetizacao_2023
FROM ({FULLTIME_CHANGE_SQL}) f
"""


def _corr(x: str, y: str) -> str:
    """Pearson over pairwise-complete rows; NULL with < 2 pairs or a constant side."""
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


PANEL_CORRELATIONS_SQL = f"""
WITH years AS (SELECT range AS ano FROM range(2019, 2026)),
gdp AS (
    SELECT id_municipio, y AS ano, CASE y WHEN 2019 THEN pib_2019 WHEN 2020 THEN pib_2020 WHEN 2021 THEN pib_2021
                                          WHEN 2022 THEN pib_2022 ELSE pib_2023 END AS pib
    FROM pib_municipio, (SELECT range AS y FROM range(2019, 2024)) yy
    WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')
),
cyc AS (
    SELECT id_municipio, ano, score FROM ({_SCORES}) a WHERE score IS NOT NULL
    UNION ALL SELECT id_municipio, ano + 1, score FROM ({_SCORES}) b WHERE ano + 1 <= 2024 AND score IS NOT NULL
),
rows_ AS (
    SELECT d.id_municipio, y.ano, c.score, g.pib, dm.populacao, dm.taxa_alfabetizacao
    FROM municipio_diretorio d CROSS JOIN years y
    JOIN cyc c ON c.id_municipio = d.id_municipio AND c.ano = y.ano
    LEFT JOIN gdp g ON g.id_municipio = d.id_municipio AND g.ano = y.ano
    LEFT JOIN ({_DEMOGRAPHICS}) dm ON dm.id_municipio = d.id_municipio
),
share AS (
    SELECT CO_MUNICIPIO AS id_municipio, TRY_CAST(TRIM(NU_ANO_CENSO) AS INTEGER) AS ano,
           CASE WHEN sum(coalesce(TRY_CAST(TRIM(QT_MAT_MED) AS INTEGER), 0)) > 0 THEN 0.0 END AS s
    FROM escola_censo GROUP BY 1, 2
),
j AS (
    SELECT r.*, CASE WHEN r.populacao > 0 AND r.pib IS NOT NULL THEN r.pib / r.populacao END AS pc, sh.s
    FROM rows_ r LEFT JOIN share sh ON sh.id_municipio = r.id_municipio AND sh.ano = r.ano
)
SELECT {_corr('s', 'score')} AS corr_tecnico_saeb, {_corr('taxa_alfabetizacao', 'score')} AS corr_alfabetizacao_saeb,
       {_corr('pc', 'score')} AS corr_pib_saeb
FROM j
"""

_STACKED_PAIRS = f"""
    SELECT 'fulltime_change' AS analise, 'delta_saeb_2019_2023' AS desfecho,
           'delta_prop_mat_em_integral_2019_2023' AS indicador,
           delta_prop_mat_em_integral_2019_2023 AS x, delta_saeb_2019_2023 AS y
    FROM ({FULLTIME_CHANGE_SQL}) f
    UNION ALL
    SELECT 'structure_change', 'delta_saeb_2019_2023', indicador, x, y FROM (
        SELECT delta_saeb_2019_2023 AS y, * EXCLUDE (delta_saeb_2019_2023) FROM ({STRUCTURE_CHANGE_SQL}) s
    ) UNPIVOT INCLUDE NULLS (x FOR indicador IN (delta_prop_escolas_integral, delta_prop_escolas_prof_tec,
                             delta_prop_internet_aprendizagem, delta_prop_biblioteca, delta_prop_lab_ciencias))
    UNION ALL
    SELECT 'context_level', 'media_saeb_2023', indicador, x, y FROM (
        SELECT media_saeb_2023 AS y, pib_per_capita, taxa_alfabetizacao, prop_mat_em_integral,
               qt_mat_prof_tec::DOUBLE AS qt_mat_prof_tec
        FROM ({CONTEXT_SNAPSHOT_SQL}) c
    ) UNPIVOT INCLUDE NULLS (x FOR indicador IN (pib_per_capita, taxa_alfabetizacao, prop_mat_em_integral, qt_mat_prof_tec))
    UNION ALL
    SELECT 'context_delta', 'delta_saeb_2021_2023', indicador, x, y FROM (
        SELECT delta_saeb_2021_2023 AS y, pib_per_capita, taxa_alfabetizacao, prop_mat_em_integral,
               qt_mat_prof_tec::DOUBLE AS qt_mat_prof_tec
        FROM ({CONTEXT_SNAPSHOT_SQL}) c WHERE delta_saeb_2021_2023 IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (x FOR indicador IN (pib_per_capita, taxa_alfabetizacao, prop_mat_em_integral, qt_mat_prof_tec))
"""

CORRELATION_TABLE_SQL = f"""
WITH p AS ({_STACKED_PAIRS}),
frame AS (SELECT DISTINCT analise, desfecho, indicador FROM p),
c AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (
    SELECT *,
           rank() OVER (PARTITION BY analise, indicador ORDER BY x)
             + (count(*) OVER (PARTITION BY analise, indicador, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY analise, indicador ORDER BY y)
             + (count(*) OVER (PARTITION BY analise, indicador, y) - 1) / 2.0 AS ry
    FROM c
),
s AS (
    SELECT analise, indicador, count(*)::BIGINT AS n, {_corr('x', 'y')} AS pearson, {_corr('rx', 'ry')} AS spearman
    FROM r GROUP BY analise, indicador
)
SELECT f.analise, f.desfecho, f.indicador, coalesce(s.n, 0)::BIGINT AS n, s.pearson, s.spearman
FROM frame f LEFT JOIN s ON s.analise = f.analise AND s.indicador = f.indicador
"""

GROUP_COMPARISON_SQL = f"""
WITH c AS (
    SELECT *, CASE WHEN escolas_em_com_tecnico > 0 THEN 'Com EM + tecnico' ELSE 'Sem EM + tecnico' END AS g
    FROM ({COEXISTENCE_SQL}) x
)
SELECT g AS grupo_tecnico, count(DISTINCT id_municipio)::BIGINT AS municipios, avg(media_saeb_2023) AS media_saeb_2023,
       quantile_cont(media_saeb_2023, 0.5) AS mediana_saeb_2023, quantile_cont(media_saeb_2023, 0.25) AS q1_saeb_2023,
       quantile_cont(media_saeb_2023, 0.75) AS q3_saeb_2023, avg(prop_escolas_em_com_tecnico) AS media_prop_escolas
FROM c GROUP BY g
"""

STUDY_SUMMARY_SQL = f"""
WITH ft AS (
    SELECT avg(prop_mat_em_integral_2019) AS media_integral_2019, avg(prop_mat_em_integral_2023) AS media_integral_2023,
           avg(media_saeb_2019) AS media_saeb_2019, avg(media_saeb_2023) AS media_saeb_2023
    FROM ({FULLTIME_CHANGE_SQL}) f
), ct AS ({CORRELATION_TABLE_SQL}),
best AS (
    SELECT indicador, spearman FROM ct
    WHERE analise = 'structure_change' AND spearman IS NOT NULL
    ORDER BY abs(spearman) DESC,
             list_position(['delta_prop_escolas_integral', 'delta_prop_escolas_prof_tec',
                            'delta_prop_internet_aprendizagem', 'delta_prop_biblioteca', 'delta_prop_lab_ciencias'],
                           indicador)
    LIMIT 1
), gc AS ({GROUP_COMPARISON_SQL}),
si AS (SELECT max(spearman) AS v FROM ct WHERE analise = 'fulltime_change')
SELECT ft.*, si.v AS spearman_integral,
       CASE WHEN si.v IS NULL OR isnan(si.v) THEN NULL WHEN abs(si.v) < 0.10 THEN 'muito fraca'
            WHEN abs(si.v) < 0.30 THEN 'fraca' WHEN abs(si.v) < 0.50 THEN 'moderada' ELSE 'forte' END AS forca_integral,
       (SELECT indicador FROM best) AS melhor_indicador_estrutural,
       (SELECT spearman FROM best) AS spearman_melhor_estrutural,
       (SELECT max(media_saeb_2023) FROM gc WHERE grupo_tecnico = 'Com EM + tecnico')
         - (SELECT max(media_saeb_2023) FROM gc WHERE grupo_tecnico = 'Sem EM + tecnico') AS diferenca_saeb_tecnico,
       (SELECT max(spearman) FROM ct WHERE analise = 'context_level' AND indicador = 'pib_per_capita') AS spearman_pib,
       (SELECT max(spearman) FROM ct WHERE analise = 'context_level' AND indicador = 'taxa_alfabetizacao')
         AS spearman_alfabetizacao
FROM ft, si
"""


def _int(raw: str) -> str:
    return f"TRY_CAST(TRIM({raw}) AS INTEGER)"


def _land_school_census_sql() -> str:
    from quadro.plans.specs import SCHOOL_HISTORY_COLUMNS

    text = {"co_uf": "CO_UF", "sg_uf": "SG_UF", "no_uf": "NO_UF", "no_municipio": "NO_MUNICIPIO",
            "no_entidade": "NO_ENTIDADE", "id_municipio": "CO_MUNICIPIO", "id_escola": "CO_ENTIDADE"}
    late = {"qt_mat_med_prop", "qt_mat_med_ct", "qt_mat_med_nm", "qt_tur_med_int"}
    cols = []
    for c in SCHOOL_HISTORY_COLUMNS:
        if c == "ano":
            cols.append(f"{_int('NU_ANO_CENSO')} AS ano")
        elif c in text:
            cols.append(f"{text[c]} AS {c}")
        elif c == "in_bas":
            flags = " OR ".join(f"{_int(f)} = 1" for f in ("IN_INF", "IN_FUND", "IN_MED", "IN_PROF", "IN_EJA"))
            cols.append(f"CASE WHEN {flags} THEN 1 ELSE 0 END AS in_bas")
        elif c in late:
            cols.append(f"CASE WHEN {_int('NU_ANO_CENSO')} >= 2023 THEN {_int(c.upper())} END AS {c}")
        else:
            cols.append(f"{_int(c.upper())} AS {c}")
    return "SELECT " + ",\n       ".join(cols) + "\nFROM escola_censo"


LAND_SCHOOL_CENSUS_SQL = _land_school_census_sql()


def _land_school_2025_sql() -> str:
    from quadro.plans.specs import SCHOOL_2025_COLUMNS

    text = {"co_uf": "CO_UF", "sg_uf": "SG_UF", "no_uf": "NO_UF", "no_municipio": "NO_MUNICIPIO",
            "no_entidade": "NO_ENTIDADE", "id_municipio": "CO_MUNICIPIO", "id_escola": "CO_ENTIDADE"}
    groups = {
        "in_inf": ["IN_COMUM_CRECHE", "IN_COMUM_PRE", "IN_ESP_EXCLUSIVA_CRECHE", "IN_ESP_EXCLUSIVA_PRE"],
        "in_fund": ["IN_COMUM_FUND_AI", "IN_COMUM_FUND_AF", "IN_ESP_EXCLUSIVA_FUND_AI", "IN_ESP_EXCLUSIVA_FUND_AF"],
        "in_med": ["IN_COMUM_MEDIO_MEDIO", "IN_COMUM_MEDIO_INTEGRADO", "IN_COMUM_MEDIO_FIC", "IN_COMUM_MEDIO_NORMAL",
                   "IN_ESP_EXCLUSIVA_MEDIO_MEDIO", "IN_ESP_EXCLUSIVA_MEDIO_INTEGR", "IN_ESP_EXCLUSIVA_MEDIO_FIC",
                   "IN_ESP_EXCLUSIVA_MEDIO_NORMAL"],
        "in_eja": ["IN_COMUM_EJA_FUND", "IN_COMUM_EJA_MEDIO", "IN_COMUM_EJA_PROF", "IN_ESP_EXCLUSIVA_EJA_FUND",
                   "IN_ESP_EXCLUSIVA_EJA_MEDIO", "IN_ESP_EXCLUSIVA_EJA_PROF"],
        "in_prof": ["IN_PROFISSIONALIZANTE", "IN_COMUM_PROF", "IN_ESP_EXCLUSIVA_PROF"],
    }
    groups["in_bas"] = (groups["in_inf"] + groups["in_fund"] + groups["in_med"] + groups["in_eja"]
                        + ["IN_COMUM_PROF", "IN_ESP_EXCLUSIVA_PROF"])
    groups["in_med_padronizado"] = groups["in_med"]
    cols = []
    for c in SCHOOL_2025_COLUMNS:
        if c == "ano":
            cols.append(f"{_int('NU_ANO_CENSO')} AS ano")
        elif c in text:
            cols.append(f"{text[c]} AS {c}")
        elif c in groups:
            any_ = " OR ".join(f"{_int(f)} = 1" for f in groups[c])
            cols.append(f"CASE WHEN {any_} THEN 1 ELSE 0 END AS {c}")
        else:
            cols.append(f"{_int(c.upper())} AS {c}")
    return "SELECT " + ",\n       ".join(cols) + "\nFROM escola_2025"


LAND_SCHOOL_CENSUS_2025_SQL = _land_school_2025_sql()


def _land_enrolments_sql() -> str:
    from quadro.plans.specs import ENROLMENT_2025_COUNTS

    counts = ",\n       ".join(f"{_int('m.' + c.upper())} AS {c}" for c in ENROLMENT_2025_COUNTS)
    return f"""
SELECT {_int('m.NU_ANO_CENSO')} AS ano, s.CO_UF AS co_uf, s.SG_UF AS sg_uf, s.CO_MUNICIPIO AS id_municipio,
       s.CO_ENTIDADE AS id_escola, {_int('s.TP_DEPENDENCIA')} AS tp_dependencia,
       {_int('s.TP_LOCALIZACAO')} AS tp_localizacao,
       {counts}
FROM matricula_2025 m
LEFT JOIN escola_2025 s ON {_int('s.NU_ANO_CENSO')} = {_int('m.NU_ANO_CENSO')} AND s.CO_ENTIDADE = m.CO_ENTIDADE
"""


LAND_ENROLMENTS_2025_SQL = _land_enrolments_sql()

BUILD_MUNICIPAL_CONTEXT_SQL = f"""
WITH years AS (SELECT range::INTEGER AS ano FROM range(2019, 2026)),
gdp AS (
    SELECT id_municipio, y AS ano, CASE y WHEN 2019 THEN pib_2019 WHEN 2020 THEN pib_2020 WHEN 2021 THEN pib_2021
                                          WHEN 2022 THEN pib_2022 ELSE pib_2023 END AS pib
    FROM pib_municipio, (SELECT range AS y FROM range(2019, 2024)) yy
    WHERE regexp_full_match(id_municipio, '[0-9]{{7}}')
),
lit AS (
    SELECT id_municipio,
           sum(CASE WHEN alfabetizacao = 'Alfabetizadas' THEN coalesce({_int('populacao')}, 0) ELSE 0 END)::BIGINT AS a,
           sum(CASE WHEN alfabetizacao = 'Não alfabetizadas' THEN coalesce({_int('populacao')}, 0) ELSE 0 END)::BIGINT AS na,
           sum(coalesce({_int('populacao')}, 0))::BIGINT AS t
    FROM alfabetizacao_detalhada GROUP BY id_municipio
)
SELECT y.ano, d.id_municipio, d.nome AS nome_municipio, d.id_uf, d.sigla_uf, d.nome_uf, d.nome_regiao,
       {_int('d.capital_uf')} AS capital_uf, {_int('d.amazonia_legal')} AS amazonia_legal, d.centroide,
       2022 AS ano_base_ibge_contexto, g.pib, CASE WHEN g.pib IS NOT NULL THEN 1 ELSE 0 END AS tem_pib_no_ano,
       {_int('c.domicilios')} AS domicilios, {_int('c.populacao')} AS populacao,
       TRY_CAST(TRIM(c.area) AS DOUBLE) AS area, TRY_CAST(TRIM(c.taxa_alfabetizacao) AS DOUBLE) AS taxa_alfabetizacao,
       TRY_CAST(TRIM(c.idade_mediana) AS DOUBLE) AS idade_mediana, TRY_CAST(TRIM(c.razao_sexo) AS DOUBLE) AS razao_sexo,
       TRY_CAST(TRIM(c.indice_envelhecimento) AS DOUBLE) AS indice_envelhecimento,
       {_int('c.populacao_indigena')} AS populacao_indigena,
       {_int('c.populacao_indigena_terra_indigena')} AS populacao_indigena_terra_indigena,
       {_int('c.populacao_quilombola')} AS populacao_quilombola,
       {_int('c.populacao_quilombola_territorio_quilombola')} AS populacao_quilombola_territorio_quilombola,
       l.a AS populacao_alfabetizada_ibge, l.na AS populacao_nao_alfabetizada_ibge,
       l.t AS populacao_total_alfabetizacao_ibge, CASE WHEN l.t > 0 THEN l.a::DOUBLE / l.t END AS taxa_alfabetizacao_detalhada_calculada,
       CASE WHEN y.ano BETWEEN 2019 AND 2021 THEN 'pre_nem' WHEN y.ano BETWEEN 2022 AND 2023 THEN 'implementacao_nem'
            WHEN y.ano BETWEEN 2024 AND 2025 THEN 'pos_nem' END AS periodo_nem
FROM municipio_diretorio d CROSS JOIN years y
LEFT JOIN gdp g ON g.id_municipio = d.id_municipio AND g.ano = y.ano
LEFT JOIN censo_municipio c ON c.id_municipio = d.id_municipio
LEFT JOIN lit l ON l.id_municipio = d.id_municipio
"""

CHECK_ROW_COUNTS_SQL = """
WITH gdp AS (SELECT id_municipio FROM pib_municipio WHERE regexp_full_match(id_municipio, '[0-9]{7}')),
ctx AS (
    SELECT count(*) AS n FROM municipio_diretorio d, (SELECT range AS y FROM range(2019, 2026)) yy
    LEFT JOIN (
        SELECT id_municipio, y2 FROM pib_municipio, (SELECT range AS y2 FROM range(2019, 2024)) z
        WHERE regexp_full_match(id_municipio, '[0-9]{7}')
    ) g ON g.id_municipio = d.id_municipio AND g.y2 = yy.y
    LEFT JOIN censo_municipio c ON c.id_municipio = d.id_municipio
),
r AS (
    SELECT 'land_literacy' AS tabela, count(*)::BIGINT AS linhas, (count(DISTINCT id_municipio) * 140)::BIGINT AS esperado
    FROM alfabetizacao_detalhada
    UNION ALL SELECT 'land_gdp', (count(*) * 5)::BIGINT, (count(DISTINCT id_municipio) * 5)::BIGINT FROM gdp
    UNION ALL SELECT 'land_directory', count(*)::BIGINT, count(DISTINCT id_municipio)::BIGINT FROM municipio_diretorio
    UNION ALL SELECT 'build_municipal_context', (SELECT n FROM ctx)::BIGINT, (count(*) * 7)::BIGINT FROM municipio_diretorio
)
SELECT * FROM r WHERE linhas <> esperado
"""

CHECK_COVERAGE_SQL = f"""
WITH found AS (
    SELECT ano, count(DISTINCT id_municipio) AS n FROM (
        SELECT {_int('NU_ANO_CENSO')} AS ano, CO_MUNICIPIO AS id_municipio FROM escola_censo
        WHERE {_int('NU_ANO_CENSO')} BETWEEN 2019 AND 2024
        UNION ALL SELECT {_int('NU_ANO_CENSO')}, CO_MUNICIPIO FROM escola_2025 WHERE {_int('NU_ANO_CENSO')} = 2025
    ) x GROUP BY ano
), exp AS (
    SELECT y.range::INTEGER AS ano,
           CASE WHEN y.range = 2025 THEN (SELECT count(*) FROM municipio_diretorio)
                ELSE (SELECT count(*) FROM municipio_diretorio d
                      WHERE d.id_municipio IN (SELECT id_municipio FROM censo_municipio)) END AS e
    FROM range(2019, 2026) y
)
SELECT exp.ano, coalesce(found.n, 0)::BIGINT AS encontrados, exp.e::BIGINT AS esperados
FROM exp LEFT JOIN found ON found.ano = exp.ano
WHERE coalesce(found.n, 0) <> exp.e
"""

LAND_DEMOGRAPHICS_SQL = f"""
SELECT id_municipio, sigla_uf, {_int('domicilios')} AS domicilios, {_int('populacao')} AS populacao,
       TRY_CAST(TRIM(area) AS DOUBLE) AS area, TRY_CAST(TRIM(taxa_alfabetizacao) AS DOUBLE) AS taxa_alfabetizacao,
       TRY_CAST(TRIM(idade_mediana) AS DOUBLE) AS idade_mediana, TRY_CAST(TRIM(razao_sexo) AS DOUBLE) AS razao_sexo,
       TRY_CAST(TRIM(indice_envelhecimento) AS DOUBLE) AS indice_envelhecimento,
       {_int('populacao_indigena')} AS populacao_indigena,
       {_int('populacao_indigena_terra_indigena')} AS populacao_indigena_terra_indigena,
       {_int('populacao_quilombola')} AS populacao_quilombola,
       {_int('populacao_quilombola_territorio_quilombola')} AS populacao_quilombola_territorio_quilombola
FROM censo_municipio
"""


def _courses_staged_sql() -> str:
    counts = ["qt_curso_tec", "qt_mat_curso_tec", "qt_curso_tec_ct", "qt_mat_curso_tec_ct", "qt_curso_tec_nm",
              "qt_mat_curso_tec_nm", "qt_curso_tec_conc", "qt_mat_curso_tec_conc", "qt_curso_tec_subs",
              "qt_mat_curso_tec_subs", "qt_curso_tec_eja", "qt_mat_curso_tec_eja", "qt_curso_tec_iftp",
              "qt_mat_curso_tec_iftp", "qt_curso_tec_iftp_ct", "qt_mat_curso_tec_iftp_ct"]
    old_source = {"qt_mat_curso_tec_subs": "QT_MAT_TEC_SUBS", "qt_mat_curso_tec_eja": "QT_MAT_TEC_EJA"}
    cols = []
    for c in counts:
        old = "NULL" if "iftp" in c else _int("c." + old_source.get(c, c.upper()))
        new = "NULL" if c in ("qt_curso_tec_ct", "qt_mat_curso_tec_ct") else _int("c." + c.upper())
        cols.append(f"CASE WHEN n THEN {new} ELSE {old} END::INTEGER AS {c}")
    school = {"co_uf": "CO_UF", "sg_uf": "SG_UF", "id_municipio": "CO_MUNICIPIO", "no_municipio": "NO_MUNICIPIO",
              "no_entidade": "NO_ENTIDADE", "id_escola": "CO_ENTIDADE"}
    take = {k: f"CASE WHEN n THEN s.{v} ELSE c.{v} END AS {k}" for k, v in school.items()}
    return f"""
SELECT ano, {take['co_uf']}, {take['sg_uf']}, CASE WHEN n THEN NULL ELSE c.NO_UF END AS no_uf,
       {take['id_municipio']}, {take['no_municipio']},
       CASE WHEN n THEN {_int('s.TP_DEPENDENCIA')} ELSE {_int('c.TP_DEPENDENCIA')} END AS tp_dependencia,
       CASE WHEN n THEN {_int('s.TP_LOCALIZACAO')} ELSE {_int('c.TP_LOCALIZACAO')} END AS tp_localizacao,
       {take['id_escola']}, {take['no_entidade']},
       c.ID_AREA_CURSO_PROFISSIONAL AS id_area_curso_profissional, c.NO_AREA_CURSO_PROFISSIONAL AS no_area_curso_profissional,
       c.CO_CURSO_EDUC_PROFISSIONAL AS co_curso_educ_profissional, c.NO_CURSO_EDUC_PROFISSIONAL AS no_curso_educ_profissional,
       {", ".join(cols)}
FROM (SELECT *, {_int('NU_ANO_CENSO')} AS ano, {_int('NU_ANO_CENSO')} = 2025 AS n FROM curso_tecnico) c
LEFT JOIN escola_2025 s ON c.n AND {_int('s.NU_ANO_CENSO')} = c.ano AND s.CO_ENTIDADE = c.CO_ENTIDADE
"""


LAND_TECHNICAL_COURSES_SQL = _courses_staged_sql()

BUILD_SCHOOL_YEAR_COURSES_SQL = f"""
WITH c AS ({LAND_TECHNICAL_COURSES_SQL})
SELECT ano, co_uf, sg_uf, no_uf, id_municipio, no_municipio, tp_dependencia, tp_localizacao, id_escola, no_entidade,
       CASE WHEN ano BETWEEN 2019 AND 2021 THEN 'pre_nem' WHEN ano BETWEEN 2022 AND 2023 THEN 'implementacao_nem'
            WHEN ano BETWEEN 2024 AND 2025 THEN 'pos_nem' END AS periodo_nem,
       count(DISTINCT co_curso_educ_profissional)::BIGINT AS qt_cursos_tecnicos_distintos,
       count(DISTINCT id_area_curso_profissional)::BIGINT AS qt_areas_tecnicas_distintas,
       sum(coalesce(qt_curso_tec, 0))::BIGINT AS qt_curso_tec, sum(coalesce(qt_mat_curso_tec, 0))::BIGINT AS qt_mat_curso_tec,
       sum(coalesce(qt_curso_tec_ct, 0))::BIGINT AS qt_curso_tec_ct, sum(coalesce(qt_mat_curso_tec_ct, 0))::BIGINT AS qt_mat_curso_tec_ct,
       sum(coalesce(qt_curso_tec_nm, 0))::BIGINT AS qt_curso_tec_nm, sum(coalesce(qt_mat_curso_tec_nm, 0))::BIGINT AS qt_mat_curso_tec_nm,
       sum(coalesce(qt_curso_tec_conc, 0))::BIGINT AS qt_curso_tec_conc, sum(coalesce(qt_mat_curso_tec_conc, 0))::BIGINT AS qt_mat_curso_tec_conc,
       sum(coalesce(qt_curso_tec_subs, 0))::BIGINT AS qt_curso_tec_subs, sum(coalesce(qt_mat_curso_tec_subs, 0))::BIGINT AS qt_mat_curso_tec_subs,
       sum(coalesce(qt_curso_tec_eja, 0))::BIGINT AS qt_curso_tec_eja, sum(coalesce(qt_mat_curso_tec_eja, 0))::BIGINT AS qt_mat_curso_tec_eja,
       sum(coalesce(qt_curso_tec_iftp, 0))::BIGINT AS qt_curso_tec_iftp, sum(coalesce(qt_mat_curso_tec_iftp, 0))::BIGINT AS qt_mat_curso_tec_iftp,
       sum(coalesce(qt_curso_tec_iftp_ct, 0))::BIGINT AS qt_curso_tec_iftp_ct,
       sum(coalesce(qt_mat_curso_tec_iftp_ct, 0))::BIGINT AS qt_mat_curso_tec_iftp_ct,
       CASE WHEN sum(coalesce(qt_curso_tec, 0)) > 0 OR sum(coalesce(qt_mat_curso_tec, 0)) > 0 THEN 1 ELSE 0 END
           AS in_oferta_curso_tecnico,
       CASE WHEN sum(coalesce(qt_curso_tec_nm, 0)) > 0 OR sum(coalesce(qt_curso_tec_iftp, 0)) > 0
                 OR sum(coalesce(qt_curso_tec_iftp_ct, 0)) > 0 THEN 1 ELSE 0 END AS in_oferta_curso_tecnico_nem
FROM c WHERE id_municipio IS NOT NULL AND id_escola IS NOT NULL
GROUP BY ano, co_uf, sg_uf, no_uf, id_municipio, no_municipio, tp_dependencia, tp_localizacao, id_escola, no_entidade
"""

EXAM_BANDS_LONG_SQL = f"""
WITH staged AS (
    SELECT CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS ano_saeb, *
    FROM ({_EXAM_ROWS}) r WHERE _edicao = 2019 OR ANO_SAEB = _edicao
), long AS (
    UNPIVOT (SELECT ano_saeb, CO_MUNICIPIO AS id_municipio, DEPENDENCIA_ADM AS dependencia_adm,
                    LOCALIZACAO AS localizacao, COLUMNS('^nivel_'), _edicao FROM staged)
    ON COLUMNS('^nivel_') INTO NAME coluna VALUE percentual
)
SELECT ano_saeb, id_municipio, dependencia_adm, localizacao,
       lower(regexp_extract(coluna, '^nivel_([0-9]+)_([A-Za-z]+)([0-9]+)$', 2)) AS disciplina,
       CAST(regexp_extract(coluna, '^nivel_([0-9]+)_([A-Za-z]+)([0-9]+)$', 3) AS INTEGER) AS serie,
       CAST(regexp_extract(coluna, '^nivel_([0-9]+)_([A-Za-z]+)([0-9]+)$', 1) AS INTEGER) AS nivel,
       percentual
FROM long
WHERE NOT (_edicao = 2019 AND regexp_matches(lower(coluna), '(lp|mt)1[34]$'))
"""


def _satellite_keys(table: str) -> str:
    return f"""
    SELECT {_int('m.NU_ANO_CENSO')} AS ano, s.CO_ENTIDADE AS id_escola, s.CO_MUNICIPIO AS id_municipio
    FROM {table} m
    LEFT JOIN escola_2025 s ON {_int('s.NU_ANO_CENSO')} = {_int('m.NU_ANO_CENSO')} AND s.CO_ENTIDADE = m.CO_ENTIDADE
"""


def _check_not_null_sql() -> str:
    school = """
    SELECT {y} AS ano, CO_UF AS co_uf, SG_UF AS sg_uf, CO_MUNICIPIO AS id_municipio, CO_ENTIDADE AS id_escola FROM {t}
"""
    sources = {
        "land_school_census": (school.format(y=_int("NU_ANO_CENSO"), t="escola_censo"),
                               ["ano", "co_uf", "sg_uf", "id_municipio", "id_escola"]),
        "land_school_census_2025": (school.format(y=_int("NU_ANO_CENSO"), t="escola_2025"),
                                    ["ano", "co_uf", "sg_uf", "id_municipio", "id_escola"]),
        "land_enrolments_2025": (_satellite_keys("matricula_2025"), ["ano", "id_escola"]),
        "land_classes_2025": (_satellite_keys("turma_2025"), ["ano", "id_escola"]),
        "land_teachers_2025": (_satellite_keys("docente_2025"), ["ano", "id_escola"]),
        "land_managers_2025": (_satellite_keys("gestor_2025"), ["ano", "id_escola"]),
        "land_technical_courses": (f"SELECT ano, id_escola, id_municipio FROM ({LAND_TECHNICAL_COURSES_SQL}) c",
                                   ["ano", "id_escola"]),
    }
    parts = []
    for table, (sql, cols) in sources.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS tabela, '{c}' AS coluna, ano, id_escola, id_municipio "
                         f"FROM ({sql}) x WHERE {c} IS NULL")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _check_not_null_sql()


def _outside(table: str, column: str, source: str, accepted: str) -> str:
    return (f"SELECT '{table}' AS tabela, '{column}' AS coluna, CAST(v AS VARCHAR) AS valor, count(*)::BIGINT AS n "
            f"FROM (SELECT {column} AS v FROM ({source}) s) x WHERE v IS NOT NULL AND v NOT IN ({accepted}) GROUP BY v")


def _check_accepted_values_sql() -> str:
    exam = f"SELECT dependencia_adm, localizacao FROM ({_EXAM_STAGED}) e"
    hist = f"SELECT {_int('TP_DEPENDENCIA')} AS tp_dependencia, {_int('TP_LOCALIZACAO')} AS tp_localizacao, SG_UF AS sg_uf FROM escola_censo"
    s25 = f"SELECT {_int('TP_DEPENDENCIA')} AS tp_dependencia, {_int('TP_LOCALIZACAO')} AS tp_localizacao, SG_UF AS sg_uf FROM escola_2025"
    ufs = "SELECT sigla_uf FROM municipio_diretorio WHERE sigla_uf IS NOT NULL"
    parts = [
        _outside("land_exam_results", "dependencia_adm", exam,
                 "'Estadual', 'Federal', 'Municipal', 'Total - Estadual e Municipal', "
                 "'Total - Federal, Estadual e Municipal', 'Total - Federal, Estadual, Municipal e Privada'"),
        _outside("land_exam_results", "localizacao", exam, "'Total', 'Urbana', 'Rural'"),
    ]
    for t, src in (("land_school_census", hist), ("land_school_census_2025", s25)):
        parts += [_outside(t, "tp_dependencia", src, "1, 2, 3, 4"), _outside(t, "tp_localizacao", src, "1, 2"),
                  _outside(t, "sg_uf", src, ufs)]
    parts += [
        _outside("land_directory", "nome_regiao", "SELECT nome_regiao FROM municipio_diretorio",
                 "'Norte', 'Nordeste', 'Sudeste', 'Sul', 'Centro-Oeste'"),
        _outside("land_literacy", "sexo", "SELECT sexo FROM alfabetizacao_detalhada", "'Homens', 'Mulheres'"),
        _outside("land_literacy", "cor_raca", "SELECT cor_raca FROM alfabetizacao_detalhada",
                 "'Amarela', 'Branca', 'Indígena', 'Parda', 'Preta'"),
        _outside("land_literacy", "alfabetizacao", "SELECT alfabetizacao FROM alfabetizacao_detalhada",
                 "'Alfabetizadas', 'Não alfabetizadas'"),
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_ACCEPTED_VALUES_SQL = _check_accepted_values_sql()


def _check_relationships_sql() -> str:
    directory = "SELECT id_municipio FROM municipio_diretorio WHERE id_municipio IS NOT NULL"
    children = {
        "land_school_census": "SELECT CO_MUNICIPIO AS id_municipio FROM escola_censo",
        "land_school_census_2025": "SELECT CO_MUNICIPIO AS id_municipio FROM escola_2025",
        "land_exam_results": f"SELECT id_municipio FROM ({_EXAM_STAGED}) e",
        "land_gdp": "SELECT id_municipio FROM pib_municipio, range(5) WHERE regexp_full_match(id_municipio, '[0-9]{7}')",
        "land_demographics": "SELECT id_municipio FROM censo_municipio",
        "land_literacy": "SELECT id_municipio FROM alfabetizacao_detalhada",
    }
    parts = [_outside(t, "id_municipio", src, directory) for t, src in children.items()]
    parts.append(f"""
SELECT 'land_technical_courses' AS tabela, 'id_escola' AS coluna, c.id_escola AS valor, count(*)::BIGINT AS n
FROM ({LAND_TECHNICAL_COURSES_SQL}) c
WHERE c.ano IN (2023, 2024) AND c.id_escola IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM escola_censo s WHERE {_int('s.NU_ANO_CENSO')} = c.ano AND s.CO_ENTIDADE = c.id_escola)
GROUP BY c.id_escola""")
    return "\nUNION ALL\n".join(parts)


CHECK_RELATIONSHIPS_SQL = _check_relationships_sql()


def _check_ranges_sql() -> str:
    from quadro.plans.specs import SCHOOL_HISTORY_COLUMNS

    counts = [c for c in SCHOOL_HISTORY_COLUMNS if c.startswith("qt_")]
    late = {"qt_mat_med_prop", "qt_mat_med_ct", "qt_mat_med_nm", "qt_tur_med_int"}
    parts = []
    for c in counts:
        v = _int(c.upper())
        if c in late:
            v = f"CASE WHEN {_int('NU_ANO_CENSO')} >= 2023 THEN {v} END"
        parts.append(f"SELECT 'land_school_census' AS tabela, '{c}' AS coluna, "
                     f"coalesce(CAST({_int('NU_ANO_CENSO')} AS VARCHAR), '\\\\N') || '|' || coalesce(CO_ENTIDADE, '\\\\N') AS chave, "
                     f"CAST({v} AS DOUBLE) AS valor FROM escola_censo WHERE {v} < 0")
    for c, cond in (("area", "x <= 0"), ("taxa_alfabetizacao", "x < 0 OR x > 1")):
        parts.append(f"SELECT 'land_demographics', '{c}', coalesce(id_municipio, '\\\\N'), x FROM "
                     f"(SELECT id_municipio, TRY_CAST(TRIM({c}) AS DOUBLE) AS x FROM censo_municipio) d WHERE {cond}")
    for m in ("media_5_lp", "media_5_mt", "media_9_lp", "media_9_mt", "media_12_lp", "media_12_mt"):
        parts.append(
            f"SELECT 'land_exam_results', '{m}', concat_ws('|', coalesce(CAST(ano_saeb AS VARCHAR), '\\\\N'), "
            f"coalesce(id_municipio, '\\\\N'), coalesce(dependencia_adm, '\\\\N'), coalesce(localizacao, '\\\\N')), x "
            f"FROM (SELECT CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS ano_saeb, CO_MUNICIPIO AS id_municipio, "
            f"DEPENDENCIA_ADM AS dependencia_adm, LOCALIZACAO AS localizacao, {m.upper()} AS x "
            f"FROM ({_EXAM_ROWS}) r WHERE _edicao = 2019 OR ANO_SAEB = _edicao) e WHERE x < 0 OR x > 1000")
    return "\nUNION ALL\n".join(parts)


CHECK_RANGES_SQL = _check_ranges_sql()


def _land_satellite_sql(table: str, counts: list[str]) -> str:
    cols = ",\n       ".join(f"{_int('m.' + c.upper())} AS {c}" for c in counts)
    return f"""
SELECT {_int('m.NU_ANO_CENSO')} AS ano, s.CO_UF AS co_uf, s.SG_UF AS sg_uf, s.CO_MUNICIPIO AS id_municipio,
       s.CO_ENTIDADE AS id_escola, {_int('s.TP_DEPENDENCIA')} AS tp_dependencia,
       {_int('s.TP_LOCALIZACAO')} AS tp_localizacao,
       {cols}
FROM {table} m
LEFT JOIN escola_2025 s ON {_int('s.NU_ANO_CENSO')} = {_int('m.NU_ANO_CENSO')} AND s.CO_ENTIDADE = m.CO_ENTIDADE
"""


def _satellite_counts(name: str) -> list[str]:
    from quadro.plans import specs

    return getattr(specs, name)


LAND_CLASSES_2025_SQL = _land_satellite_sql("turma_2025", _satellite_counts("CLASS_2025_COUNTS"))
LAND_TEACHERS_2025_SQL = _land_satellite_sql("docente_2025", _satellite_counts("TEACHER_2025_COUNTS"))
LAND_MANAGERS_2025_SQL = _land_satellite_sql("gestor_2025", _satellite_counts("MANAGER_2025_COUNTS"))


def _exam_cycle_sql() -> str:
    bands12 = [f"nivel_{n}_lp12" for n in range(9)] + [f"nivel_{n}_mt12" for n in range(11)]
    bands = bands12 + ["nivel_0_lp13", "nivel_0_mt13", "nivel_0_lp14", "nivel_0_mt14"]
    band_sel = ", ".join(f"CASE WHEN _edicao = 2019 AND regexp_matches('{b}', '1[34]$') THEN NULL ELSE {b.upper().replace('NIVEL', 'nivel')} END AS {b}"
                         for b in bands)
    return f"""
WITH staged AS (
    SELECT CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS ano, CO_MUNICIPIO AS id_municipio, CO_UF AS co_uf,
           NO_UF AS no_uf, NO_MUNICIPIO AS no_municipio, DEPENDENCIA_ADM AS dependencia_adm, LOCALIZACAO AS localizacao,
           MEDIA_5_LP AS media_5_lp, MEDIA_5_MT AS media_5_mt, MEDIA_9_LP AS media_9_lp, MEDIA_9_MT AS media_9_mt,
           MEDIA_12_LP AS media_12_lp, MEDIA_12_MT AS media_12_mt, {band_sel}
    FROM ({_EXAM_ROWS}) r
    WHERE (_edicao = 2019 OR ANO_SAEB = _edicao)
      AND DEPENDENCIA_ADM = 'Total - Federal, Estadual e Municipal' AND LOCALIZACAO = 'Total'
), exam AS (
    SELECT *, (media_12_lp + media_12_mt) / 2.0 AS media_12_lp_mt,
           media_12_lp - lag(media_12_lp) OVER w AS delta_media_12_lp,
           media_12_mt - lag(media_12_mt) OVER w AS delta_media_12_mt,
           (media_12_lp + media_12_mt) / 2.0 - lag((media_12_lp + media_12_mt) / 2.0) OVER w AS delta_media_12_lp_mt
    FROM staged WINDOW w AS (PARTITION BY id_municipio ORDER BY ano)
), cyc AS (
    SELECT ano AS ano_out, 1 AS ano_edicao_saeb, * FROM exam
    UNION ALL SELECT ano + 1, 0, * FROM exam WHERE ano + 1 <= 2024
)
SELECT ano_out AS ano, ano AS ano_saeb, id_municipio, co_uf, no_uf, no_municipio, dependencia_adm, localizacao,
       media_5_lp, media_5_mt, media_9_lp, media_9_mt, media_12_lp, media_12_mt, media_12_lp_mt,
       delta_media_12_lp, delta_media_12_mt, delta_media_12_lp_mt, {", ".join(bands)},
       ano_edicao_saeb, 1 AS ano_vigencia_ciclo, 1 AS tem_saeb_no_ciclo,
       CASE WHEN ano_out BETWEEN 2019 AND 2021 THEN 'pre_nem' WHEN ano_out BETWEEN 2022 AND 2023 THEN 'implementacao_nem'
            WHEN ano_out BETWEEN 2024 AND 2025 THEN 'pos_nem' END AS periodo_nem
FROM cyc
"""


BUILD_MUNICIPAL_EXAM_CYCLE_SQL = _exam_cycle_sql()

_NORMALISED = ("lower(trim(regexp_replace(strip_accents(trim(replace(column_name, chr(65279), ''))), "
               "'[^0-9A-Za-z]+', '_', 'g'), '_'))")

COLUMN_CATALOG_SQL = f"""
SELECT table_name AS arquivo, ordinal_position::INTEGER AS posicao, column_name AS coluna,
       {_NORMALISED} AS coluna_normalizada
FROM information_schema.columns
WHERE table_name IN ('municipio_diretorio', 'pib_municipio', 'censo_municipio', 'alfabetizacao_detalhada',
                     'escola_censo', 'escola_2025', 'matricula_2025', 'turma_2025', 'docente_2025', 'gestor_2025',
                     'curso_tecnico', 'saeb_municipio')
"""

POSITION_DRIFT_SQL = f"""
WITH c AS ({COLUMN_CATALOG_SQL}),
f AS (
    SELECT *, CASE WHEN arquivo IN ('escola_censo', 'escola_2025', 'matricula_2025', 'turma_2025', 'docente_2025',
                                    'gestor_2025', 'curso_tecnico') THEN 'censo_escolar'
                   WHEN arquivo = 'saeb_municipio' THEN 'saeb'
                   WHEN arquivo IN ('pib_municipio', 'censo_municipio', 'alfabetizacao_detalhada') THEN 'ibge'
                   ELSE 'outros' END AS familia
    FROM c
)
SELECT familia, posicao, count(DISTINCT coluna_normalizada)::INTEGER AS nomes_distintos,
       count(DISTINCT arquivo)::INTEGER AS n_arquivos
FROM f GROUP BY familia, posicao
"""

VALIDATE_CODES_SQL = """
WITH obs AS (
    SELECT 'escola_censo' AS tabela, 'CO_MUNICIPIO' AS coluna, trim(CO_MUNICIPIO) AS v FROM escola_censo
    UNION ALL SELECT 'escola_censo', 'CO_UF', trim(CO_UF) FROM escola_censo
    UNION ALL SELECT 'escola_censo', 'SG_UF', trim(SG_UF) FROM escola_censo
    UNION ALL SELECT 'saeb_municipio', 'CO_MUNICIPIO', trim(CAST(CO_MUNICIPIO AS VARCHAR)) FROM saeb_municipio
    UNION ALL SELECT 'saeb_municipio', 'CO_UF', trim(CAST(CO_UF AS VARCHAR)) FROM saeb_municipio
), padded AS (
    SELECT tabela, coluna, CASE WHEN coluna = 'CO_UF' AND length(v) < 2 AND v <> '' THEN lpad(v, 2, '0') ELSE v END AS v
    FROM obs
), distinct_obs AS (SELECT DISTINCT tabela, coluna, v FROM padded WHERE v IS NOT NULL AND v <> ''),
ref AS (
    SELECT 'CO_MUNICIPIO' AS coluna, trim(id_municipio) AS v FROM municipio_diretorio
    UNION SELECT 'CO_UF', trim(id_uf) FROM municipio_diretorio
    UNION SELECT 'SG_UF', trim(sigla_uf) FROM municipio_diretorio
), flagged AS (
    SELECT o.tabela, o.coluna, o.v, r.v IS NOT NULL AS ok
    FROM distinct_obs o LEFT JOIN ref r ON r.coluna = o.coluna AND r.v = o.v
), rows_ AS (
    SELECT 'escola_censo' AS tabela, count(*) AS n FROM escola_censo
    UNION ALL SELECT 'saeb_municipio', count(*) FROM saeb_municipio
), cols AS (
    SELECT * FROM (VALUES ('escola_censo', 'CO_MUNICIPIO'), ('escola_censo', 'CO_UF'), ('escola_censo', 'SG_UF'),
                          ('saeb_municipio', 'CO_MUNICIPIO'), ('saeb_municipio', 'CO_UF')) t(tabela, coluna)
), stats AS (
    SELECT tabela, coluna, count(*) AS obs, count(*) FILTER (WHERE ok) AS val,
           list_sort(list(v) FILTER (WHERE NOT ok))[1:10] AS miss
    FROM flagged GROUP BY tabela, coluna
)
SELECT c.tabela, c.coluna, r.n::BIGINT AS n_linhas_lidas, coalesce(s.obs, 0)::BIGINT AS n_valores_observados,
       coalesce(s.val, 0)::BIGINT AS n_valores_validos,
       CASE WHEN coalesce(s.obs, 0) > 0 THEN s.val::DOUBLE / s.obs END AS compatibilidade,
       CASE WHEN s.obs > 0 AND s.val = s.obs THEN 'codigo_real_validado' ELSE 'codigo_parcialmente_compativel' END AS status,
       coalesce(s.miss, []) AS primeiros_ausentes
FROM cols c JOIN rows_ r ON r.tabela = c.tabela LEFT JOIN stats s ON s.tabela = c.tabela AND s.coluna = c.coluna
"""

_RAW = ["municipio_diretorio", "pib_municipio", "censo_municipio", "alfabetizacao_detalhada", "escola_censo",
        "escola_2025", "matricula_2025", "turma_2025", "docente_2025", "gestor_2025", "curso_tecnico",
        "saeb_municipio"]

SCHEMA_PRESENCE_SQL = f"""
WITH c AS ({COLUMN_CATALOG_SQL})
SELECT coluna_normalizada,
       {", ".join(f"max(CASE WHEN arquivo = '{t}' THEN 1 ELSE 0 END)::INTEGER AS {t}" for t in _RAW)},
       count(DISTINCT arquivo)::INTEGER AS n_arquivos
FROM c GROUP BY coluna_normalizada
"""


def _table_inventory_sql() -> str:
    from quadro.plans.catalog import RAW_NATURAL_KEYS

    parts = []
    for t, keys in RAW_NATURAL_KEYS.items():
        key = ", ".join(keys)
        parts.append(f"""
SELECT '{t}' AS tabela, true AS presente, (SELECT count(*) FROM {t})::BIGINT AS linhas,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER AS colunas,
       (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {t}))::BIGINT AS chaves_distintas,
       ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {t})))::BIGINT AS chaves_repetidas,
       ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS linhas_duplicadas,
       (SELECT sum(x) FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME c VALUE x))::BIGINT
           AS celulas_nulas""")
    return "\nUNION ALL".join(parts)


TABLE_INVENTORY_SQL = _table_inventory_sql()

# The streamed landing holds exactly the rows of the batch landing.
INCREMENTAL_CENSUS_LANDING_SQL = LAND_SCHOOL_CENSUS_SQL

UPSERT_DOCUMENTS_SQL = """
WITH gdp AS (
    SELECT id_municipio, nome_municipio, y::INTEGER AS ano,
           CASE y WHEN 2019 THEN pib_2019 WHEN 2020 THEN pib_2020 WHEN 2021 THEN pib_2021
                  WHEN 2022 THEN pib_2022 ELSE pib_2023 END AS pib
    FROM pib_municipio, (SELECT range AS y FROM range(2019, 2024)) yy
    WHERE regexp_full_match(id_municipio, '[0-9]{7}')
), target AS (SELECT * FROM gdp WHERE ano <= 2022),
batch AS (SELECT id_municipio, nome_municipio, ano, pib * 1.01 AS pib FROM gdp WHERE ano >= 2022)
SELECT t.* FROM target t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id_municipio = t.id_municipio AND b.ano = t.ano)
UNION ALL SELECT * FROM batch
"""

UPSERT_GRAPH_PROPERTIES_SQL = f"""
WITH t AS (
    SELECT id_municipio, nome AS nome_municipio, sigla_uf, nome_regiao, {_int('capital_uf')} AS capital_uf
    FROM municipio_diretorio
), b AS (
    SELECT id_municipio, CASE WHEN {_int('populacao')} < 5000 THEN NULL ELSE sigla_uf END AS sigla_uf,
           {_int('populacao')} AS populacao
    FROM censo_municipio
)
SELECT coalesce(t.id_municipio, b.id_municipio) AS id_municipio, t.nome_municipio,
       CASE WHEN b.id_municipio IS NOT NULL THEN b.sigla_uf ELSE t.sigla_uf END AS sigla_uf,
       t.nome_regiao, t.capital_uf, b.populacao
FROM t FULL OUTER JOIN b ON t.id_municipio = b.id_municipio
"""

GRAPH_VERTICES_SQL = f"""
WITH schools AS (
    SELECT {_int('NU_ANO_CENSO')} AS ano, CO_ENTIDADE AS id_escola, NO_ENTIDADE AS no_entidade,
           CO_MUNICIPIO AS id_municipio, SG_UF AS sg_uf FROM escola_censo
    UNION ALL
    SELECT {_int('NU_ANO_CENSO')}, CO_ENTIDADE, NO_ENTIDADE, CO_MUNICIPIO, SG_UF FROM escola_2025
), latest AS (
    SELECT id_escola, max(ano) AS ano FROM schools WHERE id_escola IS NOT NULL GROUP BY id_escola
), pick AS (
    SELECT s.id_escola, max(s.no_entidade) AS no_entidade, max(s.id_municipio) AS id_municipio, max(s.sg_uf) AS sg_uf
    FROM schools s JOIN latest l ON l.id_escola = s.id_escola AND l.ano IS NOT DISTINCT FROM s.ano
    GROUP BY s.id_escola
)
SELECT 'Municipio' AS label, id_municipio AS vertex_id, NULL::INTEGER AS ano, NULL::VARCHAR AS id_municipio,
       nome AS nome_municipio, id_uf, sigla_uf, nome_uf, nome_regiao, {_int('capital_uf')} AS capital_uf,
       {_int('amazonia_legal')} AS amazonia_legal, NULL::VARCHAR AS no_entidade
FROM municipio_diretorio
UNION ALL
SELECT 'Ano', CAST(y AS VARCHAR), y::INTEGER, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT range AS y FROM range(2019, 2026)) yy
UNION ALL
SELECT 'Escola', p.id_escola, NULL, p.id_municipio, d.nome, NULL, p.sg_uf, NULL, NULL, NULL, NULL, p.no_entidade
FROM pick p LEFT JOIN municipio_diretorio d ON d.id_municipio = p.id_municipio
"""

CHECK_STRUCTURAL_NULLS_SQL = f"""
WITH exam AS (
    SELECT CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS ano_saeb, CO_MUNICIPIO AS id_municipio,
           DEPENDENCIA_ADM AS dependencia_adm, LOCALIZACAO AS localizacao, _edicao, COLUMNS('(?i)^nivel_.*(13|14)$')
    FROM ({_EXAM_ROWS}) r WHERE _edicao = 2019 OR ANO_SAEB = _edicao
), exam_long AS (
    UNPIVOT exam ON COLUMNS('(?i)^nivel_') INTO NAME coluna VALUE valor
), hist AS (
    SELECT {_int('NU_ANO_CENSO')} AS ano, CO_ENTIDADE AS id_escola,
           CASE WHEN {_int('NU_ANO_CENSO')} >= 2023 THEN {_int('QT_MAT_MED_PROP')} END AS qt_mat_med_prop,
           CASE WHEN {_int('NU_ANO_CENSO')} >= 2023 THEN {_int('QT_MAT_MED_CT')} END AS qt_mat_med_ct,
           CASE WHEN {_int('NU_ANO_CENSO')} >= 2023 THEN {_int('QT_MAT_MED_NM')} END AS qt_mat_med_nm,
           CASE WHEN {_int('NU_ANO_CENSO')} >= 2023 THEN {_int('QT_TUR_MED_INT')} END AS qt_tur_med_int
    FROM escola_censo
), hist_long AS (
    UNPIVOT hist ON qt_mat_med_prop, qt_mat_med_ct, qt_mat_med_nm, qt_tur_med_int INTO NAME coluna VALUE valor
)
SELECT 'land_exam_results' AS tabela, lower(coluna) AS coluna,
       concat_ws('|', coalesce(CAST(ano_saeb AS VARCHAR), '\\\\N'), coalesce(id_municipio, '\\\\N'),
                 coalesce(dependencia_adm, '\\\\N'), coalesce(localizacao, '\\\\N')) AS chave
FROM exam_long WHERE ano_saeb = 2019 AND _edicao <> 2019
UNION ALL
SELECT 'land_school_census', coluna, coalesce(CAST(ano AS VARCHAR), '\\\\N') || '|' || coalesce(id_escola, '\\\\N')
FROM hist_long WHERE ano < 2023
"""

CHECK_RECONCILIATION_SQL = f"""
WITH c AS (SELECT * FROM ({LAND_TECHNICAL_COURSES_SQL}) x WHERE id_municipio IS NOT NULL AND id_escola IS NOT NULL),
detail AS (
    SELECT ano, id_escola, id_municipio, sum(coalesce(qt_curso_tec, 0))::BIGINT AS dc,
           sum(coalesce(qt_mat_curso_tec, 0))::BIGINT AS dm
    FROM c GROUP BY ano, id_escola, id_municipio
), summary AS (
    SELECT ano, id_escola, id_municipio, sum(qt_curso_tec)::BIGINT AS sc, sum(qt_mat_curso_tec)::BIGINT AS sm
    FROM ({BUILD_SCHOOL_YEAR_COURSES_SQL}) r GROUP BY ano, id_escola, id_municipio
)
SELECT d.ano, d.id_escola, d.id_municipio, d.dc AS detalhe_qt_curso_tec, s.sc AS resumo_qt_curso_tec,
       d.dm AS detalhe_qt_mat_curso_tec, s.sm AS resumo_qt_mat_curso_tec
FROM detail d JOIN summary s ON s.ano = d.ano AND s.id_escola = d.id_escola AND s.id_municipio = d.id_municipio
WHERE d.dc <> s.sc OR d.dm <> s.sm
"""

# One row per municipality of the 2023 snapshot; where a 2023 exam row is
# repeated any one copy is right, so this holds exactly when there is none.
GRAPH_CONTEXT_SQL = f"""
SELECT DISTINCT ON (id_municipio) *
FROM ({CONTEXT_SNAPSHOT_SQL}) c
ORDER BY id_municipio
"""


def _municipal_exam_sql() -> str:
    from quadro.plans.specs import BAND_COLUMNS

    bands = [b for b in BAND_COLUMNS if b.endswith(("12", "13", "14"))]
    band_sel = ", ".join(
        f"CASE WHEN _edicao = 2019 AND regexp_matches('{b}', '1[34]$') THEN NULL "
        f"ELSE {b.replace('lp', 'LP').replace('mt', 'MT')} END AS {b}" for b in bands)
    return f"""
WITH s AS (
    SELECT CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS ano, CO_MUNICIPIO AS id_municipio, CO_UF AS co_uf,
           NO_UF AS no_uf, NO_MUNICIPIO AS no_municipio, DEPENDENCIA_ADM AS dependencia_adm, LOCALIZACAO AS localizacao,
           MEDIA_5_LP AS media_5_lp, MEDIA_5_MT AS media_5_mt, MEDIA_9_LP AS media_9_lp, MEDIA_9_MT AS media_9_mt,
           MEDIA_12_LP AS media_12_lp, MEDIA_12_MT AS media_12_mt, {band_sel}
    FROM ({_EXAM_ROWS}) r
    WHERE (_edicao = 2019 OR ANO_SAEB = _edicao)
      AND DEPENDENCIA_ADM = 'Total - Federal, Estadual e Municipal' AND LOCALIZACAO = 'Total'
)
SELECT *,
       CASE WHEN ano BETWEEN 2019 AND 2021 THEN 'pre_nem' WHEN ano BETWEEN 2022 AND 2023 THEN 'implementacao_nem'
            WHEN ano BETWEEN 2024 AND 2025 THEN 'pos_nem' END AS periodo_nem,
       (media_12_lp + media_12_mt) / 2.0 AS media_12_lp_mt,
       media_12_lp - lag(media_12_lp) OVER w AS delta_media_12_lp,
       media_12_mt - lag(media_12_mt) OVER w AS delta_media_12_mt,
       (media_12_lp + media_12_mt) / 2.0 - lag((media_12_lp + media_12_mt) / 2.0) OVER w AS delta_media_12_lp_mt,
       1 AS tem_saeb_no_ano
FROM s WINDOW w AS (PARTITION BY id_municipio ORDER BY ano)
"""


BUILD_MUNICIPAL_EXAM_SQL = _municipal_exam_sql()


def _land_exam_results_sql() -> str:
    from quadro.plans.specs import BAND_COLUMNS

    band_sel = ", ".join(
        f"CASE WHEN _edicao = 2019 AND regexp_matches('{b}', '1[34]$') THEN NULL "
        f"ELSE {b.replace('lp', 'LP').replace('mt', 'MT')} END AS {b}" for b in BAND_COLUMNS)
    return f"""
SELECT CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS ano_saeb,
       CAST(CASE WHEN _edicao = 2019 THEN 2019 ELSE ANO_SAEB END AS VARCHAR) AS ano_fonte,
       CO_UF AS co_uf, NO_UF AS no_uf, CO_MUNICIPIO AS id_municipio, NO_MUNICIPIO AS no_municipio,
       DEPENDENCIA_ADM AS dependencia_adm, LOCALIZACAO AS localizacao,
       MEDIA_5_LP AS media_5_lp, MEDIA_5_MT AS media_5_mt, MEDIA_9_LP AS media_9_lp, MEDIA_9_MT AS media_9_mt,
       MEDIA_12_LP AS media_12_lp, MEDIA_12_MT AS media_12_mt, {band_sel}
FROM ({_EXAM_ROWS}) r
WHERE _edicao = 2019 OR ANO_SAEB = _edicao
"""


LAND_EXAM_RESULTS_SQL = _land_exam_results_sql()


def _build_school_year_sql() -> str:
    from quadro.plans import specs

    text = {"co_uf", "sg_uf", "no_uf", "id_municipio", "no_municipio", "id_escola", "no_entidade", "fonte_censo",
            "periodo_nem"}
    base = [c for c in specs.SCHOOL_YEAR_COLUMNS if not c.endswith("_compat")]
    hist_have = set(specs.SCHOOL_HISTORY_COLUMNS)
    sats = {
        "m": ("matricula_2025", specs.ENROLMENT_2025_COUNTS), "t": ("turma_2025", specs.CLASS_2025_COUNTS),
        "d": ("docente_2025", specs.TEACHER_2025_COUNTS), "g": ("gestor_2025", specs.MANAGER_2025_COUNTS),
    }
    recent_have = set(specs.SCHOOL_2025_COLUMNS) | {c for _, cs in sats.values() for c in cs}
    period = ("CASE WHEN ano BETWEEN 2019 AND 2021 THEN '{a}' WHEN ano BETWEEN 2022 AND 2023 THEN '{b}' "
              "WHEN ano BETWEEN 2024 AND 2025 THEN '{c}' END")

    def typed(c):
        return "VARCHAR" if c in text else "INTEGER"

    def hist_expr(c):
        if c == "fonte_censo":
            return "'microdados_ed_basica_2019_2024'"
        if c == "periodo_nem":
            return period.format(a="pre_nem", b="implementacao_nem", c="pos_nem")
        if c == "ordem_periodo_nem":
            return period.format(a=1, b=2, c=3).replace("'", "")
        if c == "in_med_padronizado":
            return "in_med"
        return c if c in hist_have else f"NULL::{typed(c)}"

    def recent_expr(c):
        if c == "fonte_censo":
            return "'tabelas_tematicas_2025'"
        if c == "periodo_nem":
            return period.format(a="pre_nem", b="implementacao_nem", c="pos_nem")
        if c == "ordem_periodo_nem":
            return period.format(a=1, b=2, c=3).replace("'", "")
        if c == "in_prof_tec":
            return ("CASE WHEN coalesce(qt_mat_prof_tec, 0) > 0 OR coalesce(qt_tur_prof_tec, 0) > 0 "
                    "OR coalesce(qt_doc_prof_tec, 0) > 0 OR in_prof = 1 THEN 1 ELSE 0 END")
        if c in ("qt_mat_bas", "qt_mat_inf", "qt_mat_fund", "qt_mat_med_ct"):
            return "NULL::INTEGER"
        return c if c in recent_have else f"NULL::{typed(c)}"

    sat_ctes = ",\n".join(
        f"{k} AS (SELECT DISTINCT ON (ano, id_escola) ano, id_escola, {', '.join(cs)} "
        f"FROM ({_land_satellite_sql(t, cs)}) x WHERE id_escola IS NOT NULL)"
        for k, (t, cs) in sats.items())
    sat_cols = ", ".join(f"{k}.{c}" for k, (_, cs) in sats.items() for c in cs)
    joins = " ".join(f"LEFT JOIN {k} ON {k}.ano = s.ano AND {k}.id_escola = s.id_escola" for k in sats)
    hist_sel = ", ".join(f"CAST({hist_expr(c)} AS {typed(c)}) AS {c}" for c in base)
    recent_sel = ", ".join(f"CAST({recent_expr(c)} AS {typed(c)}) AS {c}" for c in base)
    compat = ", ".join(f"{src} AS {alias}" for alias, src in specs.SCHOOL_YEAR_COMPAT_ALIASES.items())
    return f"""
WITH h AS ({LAND_SCHOOL_CENSUS_SQL}),
s AS ({LAND_SCHOOL_CENSUS_2025_SQL}),
{sat_ctes},
r AS (SELECT s.*, {sat_cols} FROM s {joins}),
u AS (SELECT {hist_sel} FROM h UNION ALL SELECT {recent_sel} FROM r)
SELECT *, coalesce(in_med_padronizado, in_med, 0) AS in_med_compat,
       CASE WHEN coalesce(in_prof_tec, 0) = 1 OR coalesce(qt_mat_prof_tec, 0) > 0 OR coalesce(qt_tur_prof_tec, 0) > 0
                 OR coalesce(qt_doc_prof_tec, 0) > 0 THEN 1 ELSE 0 END AS in_prof_tec_compat,
       CASE WHEN coalesce(qt_mat_med_int, 0) > 0 OR coalesce(qt_tur_med_int, 0) > 0 THEN 1 ELSE 0 END
           AS in_em_tempo_integral_compat,
       {compat}
FROM u
"""


BUILD_SCHOOL_YEAR_SQL = _build_school_year_sql()

# Municipal supply: school counts by condition (rows, NULL as no), sums and ratios.
_SUPPLY_CONDITIONS = {
    "qt_escolas_urbanas": "tp_localizacao = 1", "qt_escolas_rurais": "tp_localizacao = 2",
    "qt_escolas_federais": "tp_dependencia = 1", "qt_escolas_estaduais": "tp_dependencia = 2",
    "qt_escolas_municipais": "tp_dependencia = 3", "qt_escolas_privadas": "tp_dependencia = 4",
    "qt_escolas_eb": "in_bas = 1", "qt_escolas_em": "in_med_compat = 1",
    "qt_escolas_prof_tec": "in_prof_tec_compat = 1", "qt_escolas_eja": "in_eja = 1",
    "qt_escolas_em_tempo_integral": "in_em_tempo_integral_compat = 1", "qt_escolas_biblioteca": "in_biblioteca = 1",
    "qt_escolas_internet": "in_internet = 1", "qt_escolas_internet_aprendizagem": "in_internet_aprendizagem = 1",
    "qt_escolas_lab_ciencias": "in_laboratorio_ciencias = 1", "qt_escolas_lab_info": "in_laboratorio_informatica = 1",
    "qt_escolas_lab_educ_prof": "in_laboratorio_educ_prof = 1", "qt_escolas_quadra": "in_quadra_esportes = 1",
}
_SUPPLY_SUMS = [
    ("qt_salas_utilizadas", "qt_salas_utilizadas"), ("qt_mat_bas", "qt_mat_bas"), ("qt_mat_inf", "qt_mat_inf"),
    ("qt_mat_fund", "qt_mat_fund"), ("qt_mat_med", "qt_mat_med_compat"), ("qt_mat_med_int", "qt_mat_med_int_compat"),
    ("qt_mat_prof", "qt_mat_prof"), ("qt_mat_prof_tec", "qt_mat_prof_tec_compat"), ("qt_doc_bas", "qt_doc_bas"),
    ("qt_doc_fund", "qt_doc_fund"), ("qt_doc_med", "qt_doc_med_compat"), ("qt_doc_prof_tec", "qt_doc_prof_tec_compat"),
    ("qt_tur_bas", "qt_tur_bas"), ("qt_tur_fund", "qt_tur_fund"), ("qt_tur_med", "qt_tur_med_compat"),
    ("qt_tur_med_int", "qt_tur_med_int_compat"), ("qt_tur_prof_tec", "qt_tur_prof_tec_compat"), ("qt_gest_bas", "qt_gest_bas"),
]
_SUPPLY_SHARES = [
    ("prop_escolas_em", "qt_escolas_em"), ("prop_escolas_prof_tec", "qt_escolas_prof_tec"),
    ("prop_escolas_internet", "qt_escolas_internet"),
    ("prop_escolas_internet_aprendizagem", "qt_escolas_internet_aprendizagem"),
    ("prop_escolas_biblioteca", "qt_escolas_biblioteca"), ("prop_escolas_lab_info", "qt_escolas_lab_info"),
    ("prop_escolas_lab_ciencias", "qt_escolas_lab_ciencias"), ("prop_escolas_quadra", "qt_escolas_quadra"),
]

BUILD_MUNICIPAL_SUPPLY_SQL = f"""
WITH sy AS ({BUILD_SCHOOL_YEAR_SQL}),
g AS (
    SELECT ano, id_municipio, min(sg_uf) AS sg_uf, min(no_uf) AS no_uf, min(no_municipio) AS no_municipio,
           min(periodo_nem) AS periodo_nem, count(DISTINCT id_escola)::BIGINT AS qt_escolas,
           {", ".join(f"sum(CASE WHEN {c} THEN 1 ELSE 0 END)::BIGINT AS {n}" for n, c in _SUPPLY_CONDITIONS.items())},
           {", ".join(f"sum(coalesce({src}, 0))::BIGINT AS {n}" for n, src in _SUPPLY_SUMS)}
    FROM sy GROUP BY ano, id_municipio
)
SELECT *,
       {", ".join(f"CASE WHEN qt_escolas > 0 THEN {num}::DOUBLE / qt_escolas END AS {n}" for n, num in _SUPPLY_SHARES)},
       CASE WHEN qt_tur_med > 0 THEN qt_mat_med::DOUBLE / qt_tur_med END AS media_matriculas_por_turma_em,
       CASE WHEN qt_doc_med > 0 THEN qt_mat_med::DOUBLE / qt_doc_med END AS media_matriculas_por_docente_em,
       CASE WHEN qt_tur_prof_tec > 0 THEN qt_mat_prof_tec::DOUBLE / qt_tur_prof_tec END AS media_matriculas_por_turma_prof_tec
FROM g
"""

# Municipal reform: distinct schools meeting each condition, NULL-as-0 sums, shares.
_REFORM_DISTINCT = {
    "qt_escolas_em": "coalesce(in_med_compat, 0) = 1",
    "qt_escolas_em_tempo_integral": "coalesce(in_em_tempo_integral_compat, 0) = 1",
    "qt_escolas_itinerario_aprofundamento": "coalesce(in_itinerario_aprofundamento, 0) = 1",
    "qt_escolas_itinerario_tecn_prof": "coalesce(in_itinerario_tecn_prof, 0) = 1",
}
_REFORM_SUMS = [
    ("qt_mat_med", "qt_mat_med_compat"), ("qt_mat_med_prop", "qt_mat_med_prop"), ("qt_mat_med_nm", "qt_mat_med_nm"),
    ("qt_mat_med_int", "qt_mat_med_int_compat"), ("qt_mat_med_ifa", "qt_mat_med_ifa"),
    ("qt_mat_med_ifa_ling", "qt_mat_med_ifa_ling"), ("qt_mat_med_ifa_mate", "qt_mat_med_ifa_mate"),
    ("qt_mat_med_ifa_cienc", "qt_mat_med_ifa_cienc"), ("qt_mat_med_ifa_huma", "qt_mat_med_ifa_huma"),
    ("qt_mat_med_iftp_ct", "qt_mat_med_iftp_ct"), ("qt_mat_med_iftp_qp", "qt_mat_med_iftp_qp"),
    ("qt_mat_med_arti_iftp_ct", "qt_mat_med_arti_iftp_ct"), ("qt_mat_med_arti_iftp_qp", "qt_mat_med_arti_iftp_qp"),
    ("qt_tur_med", "qt_tur_med_compat"), ("qt_tur_med_prop", "qt_tur_med_prop"), ("qt_tur_med_nm", "qt_tur_med_nm"),
    ("qt_tur_med_int", "qt_tur_med_int_compat"), ("qt_tur_med_ead", "qt_tur_med_ead"), ("qt_tur_med_ifa", "qt_tur_med_ifa"),
    ("qt_tur_med_iftp_ct", "qt_tur_med_iftp_ct"), ("qt_tur_med_iftp_qp", "qt_tur_med_iftp_qp"),
    ("qt_doc_med", "qt_doc_med_compat"), ("qt_doc_med_prop", "qt_doc_med_prop"), ("qt_doc_med_nm", "qt_doc_med_nm"),
    ("qt_doc_med_iftp_ct", "qt_doc_med_iftp_ct"), ("qt_doc_med_iftp_qp", "qt_doc_med_iftp_qp"),
    ("qt_doc_projeto_vida", "qt_doc_bas_disc_projeto_de_vida"),
    ("qt_doc_componente_profissionalizante", "qt_doc_bas_disc_profissiona"),
    ("qt_doc_info_computacao", "qt_doc_bas_disc_info_computacao"),
    ("qt_gest_espec_ens_medio", "qt_gest_bas_espec_ens_medio"),
]

BUILD_MUNICIPAL_REFORM_SQL = f"""
WITH sy AS ({BUILD_SCHOOL_YEAR_SQL}),
g AS (
    SELECT ano, id_municipio, min(sg_uf) AS sg_uf, min(no_uf) AS no_uf, min(no_municipio) AS no_municipio,
           min(periodo_nem) AS periodo_nem,
           {", ".join(f"count(DISTINCT CASE WHEN {c} THEN id_escola END)::BIGINT AS {n}" for n, c in _REFORM_DISTINCT.items())},
           {", ".join(f"sum(coalesce({src}, 0))::BIGINT AS {n}" for n, src in _REFORM_SUMS)}
    FROM sy GROUP BY ano, id_municipio
)
SELECT *,
       CASE WHEN qt_mat_med > 0 THEN qt_mat_med_int::DOUBLE / qt_mat_med END AS prop_mat_em_integral,
       CASE WHEN qt_mat_med > 0 THEN (qt_mat_med_iftp_ct + qt_mat_med_iftp_qp + qt_mat_med_arti_iftp_ct
                                     + qt_mat_med_arti_iftp_qp)::DOUBLE / qt_mat_med END AS prop_mat_em_tecnico_profissional,
       CASE WHEN qt_escolas_em > 0 THEN qt_escolas_em_tempo_integral::DOUBLE / qt_escolas_em END AS prop_escolas_em_integral,
       CASE WHEN qt_escolas_em > 0 THEN qt_escolas_itinerario_tecn_prof::DOUBLE / qt_escolas_em END
           AS prop_escolas_itinerario_tecn_prof
FROM g
"""

_COURSE_SUMS = ["qt_curso_tec", "qt_mat_curso_tec", "qt_curso_tec_ct", "qt_mat_curso_tec_ct", "qt_curso_tec_nm",
                "qt_mat_curso_tec_nm", "qt_curso_tec_conc", "qt_mat_curso_tec_conc", "qt_curso_tec_subs",
                "qt_mat_curso_tec_subs", "qt_curso_tec_eja", "qt_mat_curso_tec_eja", "qt_curso_tec_iftp",
                "qt_mat_curso_tec_iftp", "qt_curso_tec_iftp_ct", "qt_mat_curso_tec_iftp_ct"]

BUILD_MUNICIPAL_TECHNICAL_SQL = f"""
WITH base AS (
    SELECT ano, id_municipio, sg_uf, no_uf, no_municipio, periodo_nem, qt_escolas, qt_escolas_em
    FROM ({BUILD_MUNICIPAL_SUPPLY_SQL}) s
), tec AS (
    SELECT ano, id_municipio, min(sg_uf) AS sg_uf, min(no_uf) AS no_uf, min(no_municipio) AS no_municipio,
           count(DISTINCT id_escola)::BIGINT AS qt_escolas_com_curso_tecnico,
           sum(qt_cursos_tecnicos_distintos)::BIGINT AS qt_cursos_tecnicos_distintos,
           sum(qt_areas_tecnicas_distintas)::BIGINT AS qt_areas_tecnicas_distintas,
           {", ".join(f"sum(coalesce({c}, 0))::BIGINT AS {c}" for c in _COURSE_SUMS)}
    FROM ({BUILD_SCHOOL_YEAR_COURSES_SQL}) c GROUP BY ano, id_municipio
)
SELECT b.ano, b.id_municipio, coalesce(t.sg_uf, b.sg_uf) AS sg_uf, coalesce(t.no_uf, b.no_uf) AS no_uf,
       coalesce(t.no_municipio, b.no_municipio) AS no_municipio, b.periodo_nem, b.qt_escolas, b.qt_escolas_em,
       CASE WHEN b.ano >= 2023 THEN 1 ELSE 0 END AS tem_historico_tecnico_no_ano,
       coalesce(t.qt_escolas_com_curso_tecnico, 0)::BIGINT AS qt_escolas_com_curso_tecnico,
       coalesce(t.qt_cursos_tecnicos_distintos, 0)::BIGINT AS qt_cursos_tecnicos_distintos,
       coalesce(t.qt_areas_tecnicas_distintas, 0)::BIGINT AS qt_areas_tecnicas_distintas,
       {", ".join(f"coalesce(t.{c}, 0)::BIGINT AS {c}" for c in _COURSE_SUMS)},
       CASE WHEN b.qt_escolas > 0 THEN coalesce(t.qt_escolas_com_curso_tecnico, 0)::DOUBLE / b.qt_escolas END
           AS prop_escolas_com_curso_tecnico,
       CASE WHEN b.qt_escolas_em > 0 THEN coalesce(t.qt_escolas_com_curso_tecnico, 0)::DOUBLE / b.qt_escolas_em END
           AS prop_escolas_em_com_curso_tecnico
FROM base b LEFT JOIN tec t ON t.ano = b.ano AND t.id_municipio = b.id_municipio
"""


def _municipal_panel_sql() -> str:
    from quadro.plans import municipal, specs

    exam_map = {"ano_saeb_referencia": "ano_saeb", "in_ano_edicao_saeb": "ano_edicao_saeb",
                "in_ano_vigencia_ciclo": "ano_vigencia_ciclo", "saeb_dependencia_adm_canonica": "dependencia_adm",
                "saeb_localizacao_canonica": "localizacao", "tem_saeb_no_ano": "tem_saeb_no_ciclo"}
    cols = [f"cx.{c}" for c in municipal.PANEL_CONTEXT]
    cols += [f"sp.{c}" for c in municipal.PANEL_SUPPLY]
    cols += [f"rf.{c}" for c in municipal.PANEL_REFORM]
    cols += [f"tc.{c}" for c in municipal.PANEL_TECHNICAL]
    cols += [f"cy.{exam_map.get(c, c)} AS {c}" for c in specs.PANEL_EXAM_COLUMNS]
    cols.append("CASE WHEN cy.tem_saeb_no_ciclo IS NOT NULL THEN 1 ELSE 0 END AS tem_saeb_no_ano_flag")
    key = "ON {a}.ano = cx.ano AND {a}.id_municipio = cx.id_municipio"
    return f"""
SELECT {", ".join(cols)}
FROM ({BUILD_MUNICIPAL_CONTEXT_SQL}) cx
LEFT JOIN ({BUILD_MUNICIPAL_SUPPLY_SQL}) sp {key.format(a='sp')}
LEFT JOIN ({BUILD_MUNICIPAL_REFORM_SQL}) rf {key.format(a='rf')}
LEFT JOIN ({BUILD_MUNICIPAL_TECHNICAL_SQL}) tc {key.format(a='tc')}
LEFT JOIN ({BUILD_MUNICIPAL_EXAM_CYCLE_SQL}) cy {key.format(a='cy')}
"""


BUILD_MUNICIPAL_PANEL_SQL = _municipal_panel_sql()

SERVE_MUNICIPAL_TECHNICAL_SQL = f"""
SELECT *,
       CASE WHEN coalesce(qt_escolas, 0) > 0 THEN qt_escolas_com_curso_tecnico::DOUBLE / qt_escolas END
           AS escolas_com_tecnico_por_total_escolas,
       CASE WHEN coalesce(qt_escolas_em, 0) > 0 THEN qt_escolas_com_curso_tecnico::DOUBLE / qt_escolas_em END
           AS escolas_com_tecnico_por_escolas_em,
       CASE WHEN coalesce(qt_escolas_com_curso_tecnico, 0) > 0 THEN qt_mat_curso_tec::DOUBLE / qt_escolas_com_curso_tecnico END
           AS matriculas_tecnicas_por_escola_com_tecnico,
       CASE WHEN coalesce(qt_escolas, 0) > 0 THEN qt_mat_curso_tec::DOUBLE / qt_escolas END
           AS matriculas_tecnicas_por_escola_total,
       CASE WHEN coalesce(qt_escolas_com_curso_tecnico, 0) > 0
            THEN qt_cursos_tecnicos_distintos::DOUBLE / qt_escolas_com_curso_tecnico END
           AS cursos_tecnicos_distintos_por_escola_com_tecnico
FROM ({BUILD_MUNICIPAL_TECHNICAL_SQL}) t
"""


def _serve_municipal_reform_sql() -> str:
    from quadro.plans.serving import REFORM_VIEW

    computed = {
        "pib_per_capita": "CASE WHEN coalesce(populacao, 0) > 0 AND pib IS NOT NULL THEN pib / populacao END",
        "qt_mat_med_por_mil_hab": "CASE WHEN coalesce(populacao, 0) > 0 THEN qt_mat_med * 1000.0 / populacao END",
        "qt_mat_med_nm_por_mil_hab": "CASE WHEN coalesce(populacao, 0) > 0 THEN qt_mat_med_nm * 1000.0 / populacao END",
        "qt_mat_med_iftp_ct_por_mil_hab":
            "CASE WHEN coalesce(populacao, 0) > 0 THEN qt_mat_med_iftp_ct * 1000.0 / populacao END",
        "qt_mat_med_iftp_qp_por_mil_hab":
            "CASE WHEN coalesce(populacao, 0) > 0 THEN qt_mat_med_iftp_qp * 1000.0 / populacao END",
        "tem_saeb_no_ano_flag": "CASE WHEN tem_saeb_no_ano_flag = 1 THEN 1 ELSE 0 END",
    }
    cols = [f"CAST({computed[c]} AS DOUBLE) AS {c}" if c in computed and c != "tem_saeb_no_ano_flag"
            else (f"{computed[c]} AS {c}" if c in computed else c) for c in REFORM_VIEW]
    return f"SELECT {', '.join(cols)} FROM ({BUILD_MUNICIPAL_PANEL_SQL}) p"


SERVE_MUNICIPAL_REFORM_SQL = _serve_municipal_reform_sql()


def _serve_school_secondary_sql() -> str:
    from quadro.plans.serving import SCHOOL_CONTEXT, SECONDARY_SCHOOL_COLUMNS

    ratios = [
        ("prop_mat_em_integral_escola", "qt_mat_med_int_compat", "qt_mat_med_compat"),
        ("prop_mat_em_tecnico_profissional_escola", "qt_mat_prof_tec_compat", "qt_mat_med_compat"),
        ("prop_tur_em_integral_escola", "qt_tur_med_int_compat", "qt_tur_med_compat"),
        ("prop_doc_em_prof_tec_escola", "qt_doc_prof_tec", "qt_doc_med_compat"),
    ]
    tail = ["ano_saeb_referencia", "tem_saeb_no_ano_flag", "pib", "tem_pib_no_ano", "populacao", "taxa_alfabetizacao",
            "taxa_alfabetizacao_detalhada_calculada", "media_12_lp", "media_12_mt", "media_12_lp_mt",
            "delta_media_12_lp", "delta_media_12_mt", "delta_media_12_lp_mt"]
    cols = (["e.ano", "e.id_municipio"] + [f"m.{c}" for c in SCHOOL_CONTEXT] + [f"e.{c}" for c in SECONDARY_SCHOOL_COLUMNS]
            + [f"CASE WHEN coalesce(e.{d}, 0) > 0 THEN e.{n}::DOUBLE / e.{d} END AS {o}" for o, n, d in ratios]
            + [f"m.{c}" for c in tail])
    return f"""
SELECT {", ".join(cols)}
FROM ({BUILD_SCHOOL_YEAR_SQL}) e
LEFT JOIN ({BUILD_MUNICIPAL_PANEL_SQL}) m ON m.ano = e.ano AND m.id_municipio = e.id_municipio
"""


SERVE_SCHOOL_SECONDARY_SQL = _serve_school_secondary_sql()


def _serve_school_technical_sql() -> str:
    from quadro.plans.serving import SCHOOL_CONTEXT, SCHOOL_MUNICIPAL_TAIL

    cols = (["c.ano", "c.id_municipio"] + [f"m.{x}" for x in SCHOOL_CONTEXT]
            + ["c.tp_dependencia", "c.tp_localizacao", "c.no_entidade", "c.id_escola", "c.periodo_nem",
               "c.qt_cursos_tecnicos_distintos", "c.qt_areas_tecnicas_distintas"]
            + [f"c.{x}" for x in _COURSE_SUMS] + ["c.in_oferta_curso_tecnico", "c.in_oferta_curso_tecnico_nem"]
            + [f"m.{x}" for x in SCHOOL_MUNICIPAL_TAIL])
    return f"""
SELECT {", ".join(cols)}
FROM ({BUILD_SCHOOL_YEAR_COURSES_SQL}) c
LEFT JOIN ({BUILD_MUNICIPAL_PANEL_SQL}) m ON m.ano = c.ano AND m.id_municipio = c.id_municipio
"""


SERVE_SCHOOL_TECHNICAL_SQL = _serve_school_technical_sql()


def _serve_school_combined_sql() -> str:
    from quadro.plans.serving import COMBINED_SCHOOL, COMBINED_TECHNICAL, SCHOOL_CONTEXT, SCHOOL_MUNICIPAL_TAIL

    cols = (["e.ano", "e.id_municipio"] + [f"e.{x}" for x in SCHOOL_CONTEXT] + [f"e.{x}" for x in COMBINED_SCHOOL]
            + [f"t.{x}" for x in COMBINED_TECHNICAL] + [f"e.{x}" for x in SCHOOL_MUNICIPAL_TAIL]
            + ["CASE WHEN coalesce(e.in_med_padronizado, 0) = 1 AND coalesce(t.in_oferta_curso_tecnico, 0) = 1 "
               "THEN 1 ELSE 0 END AS tem_em_e_tecnico_no_mesmo_ano",
               "CASE WHEN coalesce(e.in_med_padronizado, 0) = 1 AND coalesce(t.in_oferta_curso_tecnico_nem, 0) = 1 "
               "THEN 1 ELSE 0 END AS tem_em_e_tecnico_no_nem"])
    return f"""
SELECT {", ".join(cols)}
FROM ({SERVE_SCHOOL_SECONDARY_SQL}) e
LEFT JOIN ({SERVE_SCHOOL_TECHNICAL_SQL}) t
       ON t.ano = e.ano AND t.id_escola = e.id_escola AND t.id_municipio = e.id_municipio
"""


SERVE_SCHOOL_COMBINED_SQL = _serve_school_combined_sql()


def _serve_municipal_panel_sql() -> str:
    from quadro.plans import municipal, specs

    ctx = municipal.PANEL_CONTEXT
    cut = ctx.index("pib") + 1
    supply = municipal.PANEL_SUPPLY
    scut = supply.index("qt_mat_prof_tec") + 1
    tech = [c for c in municipal.PANEL_TECHNICAL if not c.startswith("prop_")]
    per = "CASE WHEN coalesce(populacao, 0) > 0 THEN {c} * 1000.0 / populacao END"
    cols = (ctx[:cut]
            + ["CASE WHEN coalesce(populacao, 0) > 0 AND pib IS NOT NULL THEN pib / populacao END AS pib_per_capita"]
            + ctx[cut:] + supply[:scut]
            + [f"CAST({per.format(c='qt_mat_med')} AS DOUBLE) AS qt_mat_med_por_mil_hab",
               f"CAST({per.format(c='qt_mat_prof_tec')} AS DOUBLE) AS qt_mat_prof_tec_por_mil_hab"]
            + supply[scut:] + municipal.PANEL_REFORM + tech
            + ["CASE WHEN coalesce(qt_escolas, 0) > 0 THEN qt_escolas_com_curso_tecnico::DOUBLE / qt_escolas END"
               " AS prop_escolas_com_curso_tecnico",
               "CASE WHEN coalesce(qt_escolas_em, 0) > 0 THEN qt_escolas_com_curso_tecnico::DOUBLE / qt_escolas_em END"
               " AS prop_escolas_em_com_curso_tecnico"]
            + specs.PANEL_EXAM_COLUMNS
            + ["CASE WHEN tem_saeb_no_ano_flag = 1 THEN 1 ELSE 0 END AS tem_saeb_no_ano_flag"])
    return f"SELECT {', '.join(cols)} FROM ({BUILD_MUNICIPAL_PANEL_SQL}) p"


SERVE_MUNICIPAL_PANEL_SQL = _serve_municipal_panel_sql()

PERIOD_TREND_SQL = f"""
SELECT ano, periodo_nem, avg(media_12_lp_mt) AS media_saeb_em,
       avg(prop_escolas_em_com_curso_tecnico) AS prop_escolas_em_com_tecnico,
       avg(prop_escolas_com_curso_tecnico) AS prop_escolas_com_tecnico,
       avg(prop_mat_em_tecnico_profissional) AS prop_mat_em_tecnico_profissional
FROM ({SERVE_MUNICIPAL_PANEL_SQL}) p GROUP BY ano, periodo_nem
"""

COEXISTENCE_TREND_SQL = f"""
SELECT ano, count(*)::BIGINT AS escolas_em_tecnico, avg(tem_em_e_tecnico_no_mesmo_ano) AS share_em_e_tecnico_no_mesmo_ano,
       avg(tem_em_e_tecnico_no_nem) AS share_em_e_tecnico_no_nem
FROM ({SERVE_SCHOOL_COMBINED_SQL}) c GROUP BY ano
"""


def _release_quality_report_sql() -> str:
    tables = [
        ("srv_municipio_ano_painel_educacional", SERVE_MUNICIPAL_PANEL_SQL, ["ano", "id_municipio"], 174),
        ("srv_municipio_ano_nem", SERVE_MUNICIPAL_REFORM_SQL, ["ano", "id_municipio"], 96),
        ("srv_municipio_ano_tecnico", SERVE_MUNICIPAL_TECHNICAL_SQL, ["ano", "id_municipio"], 35),
        ("srv_escola_ano_em", SERVE_SCHOOL_SECONDARY_SQL, ["ano", "id_municipio", "id_escola"], 93),
        ("srv_escola_ano_tecnico", SERVE_SCHOOL_TECHNICAL_SQL, ["ano", "id_municipio", "id_escola"], 44),
        ("srv_escola_ano_em_tecnico", SERVE_SCHOOL_COMBINED_SQL, ["ano", "id_municipio", "id_escola"], 79),
    ]
    parts = []
    for name, sql, keys, width in tables:
        grain = "municipio/ano" if name.startswith("srv_municipio") else "escola/ano"
        entity = "id_municipio" if grain == "municipio/ano" else "id_escola"
        nulls = " OR ".join(f"{k} IS NULL" for k in keys)
        parts.append(f"""
SELECT '{name}' AS tabela, '{grain}' AS grao, '{" + ".join(keys)}' AS chave_natural,
       count(*)::BIGINT AS linhas_fonte, count(*)::BIGINT AS linhas_parquet, {width} AS colunas,
       (count(*) - count(DISTINCT ({", ".join(keys)})))::BIGINT AS chaves_duplicadas,
       (count(*) FILTER (WHERE {nulls}))::BIGINT AS chaves_nulas,
       count(DISTINCT {entity})::BIGINT AS entidades_distintas, min(ano) AS ano_minimo, max(ano) AS ano_maximo,
       true AS parquet_confere,
       (count(*) - count(DISTINCT ({", ".join(keys)}))) = 0 AND (count(*) FILTER (WHERE {nulls})) = 0
           AS qualidade_chave_aprovada
FROM ({sql}) t""")
    return "\nUNION ALL".join(parts)


RELEASE_QUALITY_REPORT_SQL = _release_quality_report_sql()


def _join_cardinality_report_sql() -> str:
    tables = {
        "srv_municipio_ano_painel_educacional": SERVE_MUNICIPAL_PANEL_SQL,
        "srv_municipio_ano_nem": SERVE_MUNICIPAL_REFORM_SQL,
        "srv_municipio_ano_tecnico": SERVE_MUNICIPAL_TECHNICAL_SQL,
        "srv_escola_ano_em": SERVE_SCHOOL_SECONDARY_SQL,
        "srv_escola_ano_tecnico": SERVE_SCHOOL_TECHNICAL_SQL,
        "srv_escola_ano_em_tecnico": SERVE_SCHOOL_COMBINED_SQL,
    }
    municipal = [t for t in tables if t.startswith("srv_municipio")]
    school = [t for t in tables if t.startswith("srv_escola")]
    pairs = []
    for group, keys in ((municipal, ["ano", "id_municipio"]), (school, ["ano", "id_municipio", "id_escola"])):
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                pairs.append((a, b, "1:0..1", keys))
    pairs += [(a, b, "N:0..1", ["ano", "id_municipio"]) for a in school for b in municipal]
    alias = {t: f"t{i}" for i, t in enumerate(tables)}
    ctes = ",\n".join(f"{alias[t]} AS MATERIALIZED ({sql})" for t, sql in tables.items())
    parts = []
    for a, b, expected, keys in pairs:
        k = ", ".join(keys)
        on = " AND ".join(f"x.{c} IS NOT DISTINCT FROM y.{c}" for c in keys)
        holds = "my <= 1" + (" AND mx <= 1" if expected.startswith("1") else "")
        parts.append(f"""
SELECT '{a}' AS tabela_origem, '{b}' AS tabela_destino, '{expected}' AS cardinalidade_esperada,
       '{" + ".join(keys)}' AS colunas, mx::BIGINT AS max_linhas_por_chave_origem,
       my::BIGINT AS max_linhas_por_chave_destino, n::BIGINT AS chaves_origem, np::BIGINT AS chaves_origem_com_par,
       (CASE WHEN mx <= 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN my <= 1 THEN '0..1' ELSE 'N' END)
           AS cardinalidade_observada,
       {holds} AS confere
FROM (
    SELECT max(x.c) AS mx, coalesce(max(y.c), 0) AS my, count(*) AS n, count(y.c) AS np
    FROM (SELECT {k}, count(*) AS c FROM {alias[a]} GROUP BY {k}) x
    LEFT JOIN (SELECT {k}, count(*) AS c FROM {alias[b]} GROUP BY {k}) y ON {on}
) z""")
    return f"WITH {ctes}\n" + "\nUNION ALL".join(parts)


JOIN_CARDINALITY_REPORT_SQL = _join_cardinality_report_sql()

TERRITORIAL_REPORT_SQL = f"""
WITH sy AS (
    SELECT s.*, d.sigla_uf, d.nome_regiao FROM ({BUILD_SCHOOL_YEAR_SQL}) s
    LEFT JOIN municipio_diretorio d ON s.id_municipio = d.id_municipio WHERE ano IS NOT NULL
), t AS (
    SELECT 'uf' AS nivel, sigla_uf AS territorio, * FROM sy WHERE sigla_uf IS NOT NULL
    UNION ALL SELECT 'regiao', nome_regiao, * FROM sy WHERE nome_regiao IS NOT NULL
    UNION ALL SELECT 'pais', 'Brasil', * FROM sy
), g AS (
    SELECT ano, nivel, territorio, count(DISTINCT id_escola) AS qt_escolas,
           count(DISTINCT CASE WHEN in_med_compat = 1 THEN id_escola END) AS qt_escolas_em,
           coalesce(sum(qt_mat_med_compat), 0)::BIGINT AS qt_mat_med,
           coalesce(sum(qt_mat_med_int_compat), 0)::BIGINT AS qt_mat_med_int,
           coalesce(sum(qt_mat_prof_tec_compat), 0)::BIGINT AS qt_mat_prof_tec
    FROM t GROUP BY ano, nivel, territorio
)
SELECT *, qt_mat_med_int::DOUBLE / nullif(qt_mat_med, 0) AS prop_mat_em_integral,
       qt_escolas_em::DOUBLE / nullif(qt_escolas, 0) AS prop_escolas_em
FROM g
"""

ADOPTION_EVENT_STUDY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({BUILD_SCHOOL_YEAR_SQL}) s WHERE in_med_compat = 1 AND ano IS NOT NULL),
a AS (
    SELECT id_escola, min(ano) FILTER (WHERE in_em_tempo_integral_compat = 1) AS adocao
    FROM r GROUP BY id_escola HAVING min(ano) < adocao
)
SELECT r.ano - a.adocao AS anos_desde_adocao, count(DISTINCT r.id_escola) AS qt_escolas, avg(qt_mat_med) AS media_mat_med,
       avg(qt_mat_prof_tec) AS media_mat_prof_tec,
       sum(coalesce(qt_mat_med_int, 0))::DOUBLE / nullif(sum(coalesce(qt_mat_med, 0)), 0) AS prop_mat_em_integral
FROM r JOIN a ON r.id_escola = a.id_escola GROUP BY 1
"""


def _text_key(keys: list[str]) -> str:
    """Key values as text joined by '|', NULL written as \\N."""
    return " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '\\N')" for k in keys)


def _check_staged_measures_sql() -> str:
    demographic = ["domicilios", "populacao", "idade_mediana", "razao_sexo", "indice_envelhecimento", "populacao_indigena",
                   "populacao_indigena_terra_indigena", "populacao_quilombola", "populacao_quilombola_territorio_quilombola"]
    school = ["ano", "id_escola"]
    counts_2025 = {"land_enrolments_2025": (LAND_ENROLMENTS_2025_SQL, "ENROLMENT_2025_COUNTS"),
                   "land_classes_2025": (LAND_CLASSES_2025_SQL, "CLASS_2025_COUNTS"),
                   "land_teachers_2025": (LAND_TEACHERS_2025_SQL, "TEACHER_2025_COUNTS"),
                   "land_managers_2025": (LAND_MANAGERS_2025_SQL, "MANAGER_2025_COUNTS")}
    measured = [
        ("land_gdp", LAND_GDP_SQL, ["pib"], ["id_municipio", "ano"]),
        ("land_literacy", LAND_LITERACY_SQL, ["populacao"], ["id_municipio", "cor_raca", "sexo", "grupo_idade", "alfabetizacao"]),
        ("land_demographics", LAND_DEMOGRAPHICS_SQL, demographic, ["id_municipio"]),
        ("land_technical_courses", LAND_TECHNICAL_COURSES_SQL, _satellite_counts("COURSE_COUNTS"),
         [*school, "id_area_curso_profissional", "co_curso_educ_profissional"]),
        *((t, sql, _satellite_counts(spec), school) for t, (sql, spec) in counts_2025.items()),
    ]
    parts = [f"SELECT '{t}' AS tabela, 'nao_negativo' AS regra, '{c}' AS coluna, {_text_key(keys)} AS chave, {c}::DOUBLE AS valor "
             f"FROM ({sql}) x WHERE {c} < 0" for t, sql, columns, keys in measured for c in columns]
    parts += [f"SELECT '{t}', 'chave_unica', 'ano|id_escola', {_text_key(school)}, count(*)::DOUBLE FROM ({sql}) x "
              "GROUP BY ano, id_escola HAVING count(*) > 1" for t, (sql, _) in counts_2025.items()]
    return "\nUNION ALL\n".join(parts)


CHECK_STAGED_MEASURES_SQL = _check_staged_measures_sql()


def _check_municipal_rollups_sql() -> str:
    census = {"build_municipal_supply": BUILD_MUNICIPAL_SUPPLY_SQL, "build_municipal_reform": BUILD_MUNICIPAL_REFORM_SQL,
              "build_municipal_technical": BUILD_MUNICIPAL_TECHNICAL_SQL}
    tables = census | {"build_municipal_context": BUILD_MUNICIPAL_CONTEXT_SQL, "build_municipal_panel": BUILD_MUNICIPAL_PANEL_SQL}
    sums = [f"""
SELECT 'build_municipal_supply' AS tabela, 'soma' AS regra, coalesce(s.ano, m.ano) AS ano,
       coalesce(s.id_municipio, m.id_municipio) AS id_municipio, '{c}' AS coluna, s.v AS esperado, m.v AS encontrado
FROM (SELECT ano, id_municipio, sum(coalesce({c}_compat, 0))::BIGINT AS v FROM ({BUILD_SCHOOL_YEAR_SQL}) x GROUP BY ALL) s
FULL JOIN (SELECT ano, id_municipio, coalesce({c}, 0)::BIGINT AS v FROM ({BUILD_MUNICIPAL_SUPPLY_SQL}) x) m
ON s.ano IS NOT DISTINCT FROM m.ano AND s.id_municipio IS NOT DISTINCT FROM m.id_municipio
WHERE s.v IS DISTINCT FROM m.v""" for c in ("qt_mat_med", "qt_tur_med", "qt_doc_med", "qt_mat_prof_tec")]
    known = "WHERE id_municipio IN (SELECT id_municipio FROM censo_municipio)"
    coverage = [f"""
SELECT * FROM (
    SELECT '{t}', 'cobertura', y.ano::INTEGER, NULL::VARCHAR, 'id_municipio',
           (CASE WHEN {t in census} AND y.ano < 2025 THEN (SELECT count(*) FROM municipio_diretorio {known})
                 ELSE (SELECT count(*) FROM municipio_diretorio) END)::BIGINT AS esperado,
           count(DISTINCT x.id_municipio)::BIGINT AS encontrado
    FROM range(2019, 2026) y(ano) LEFT JOIN ({sql}) x ON x.ano = y.ano GROUP BY y.ano
) c WHERE esperado <> encontrado""" for t, sql in tables.items()]
    return "\nUNION ALL".join(sums + coverage)


CHECK_MUNICIPAL_ROLLUPS_SQL = _check_municipal_rollups_sql()


def _check_model_rules_sql() -> str:
    town, school = ["ano", "id_municipio"], ["ano", "id_municipio", "id_escola"]
    source = ("fonte_censo", "'microdados_ed_basica_2019_2024', 'tabelas_tematicas_2025'")
    period = ("periodo_nem", "'pre_nem', 'implementacao_nem', 'pos_nem'")
    exam, history = ("ano_saeb", "2019, 2021, 2023"), ("tem_historico_tecnico_no_ano", "0, 1")
    has_exam, offer, both = ("tem_saeb_no_ano_flag", "0, 1"), ("in_oferta_curso_tecnico", "0, 1"), ("tem_em_e_tecnico_no_mesmo_ano", "0, 1")
    models = {
        "build_school_year": (BUILD_SCHOOL_YEAR_SQL, school, [source, period]),
        "build_school_year_courses": (BUILD_SCHOOL_YEAR_COURSES_SQL, school, [period, offer]),
        "build_municipal_context": (BUILD_MUNICIPAL_CONTEXT_SQL, town, [period]),
        "build_municipal_exam": (BUILD_MUNICIPAL_EXAM_SQL, town, [period]),
        "build_municipal_exam_cycle": (BUILD_MUNICIPAL_EXAM_CYCLE_SQL, town, [period, exam]),
        "build_municipal_supply": (BUILD_MUNICIPAL_SUPPLY_SQL, town, [period]),
        "build_municipal_reform": (BUILD_MUNICIPAL_REFORM_SQL, town, [period]),
        "build_municipal_technical": (BUILD_MUNICIPAL_TECHNICAL_SQL, town, [period, history]),
        "build_municipal_panel": (BUILD_MUNICIPAL_PANEL_SQL, town, [period, has_exam, history]),
        "serve_municipal_panel": (SERVE_MUNICIPAL_PANEL_SQL, town, [period, has_exam, history]),
        "serve_municipal_reform": (SERVE_MUNICIPAL_REFORM_SQL, town, [period, has_exam]),
        "serve_municipal_technical": (SERVE_MUNICIPAL_TECHNICAL_SQL, town, [period, history]),
        "serve_school_secondary": (SERVE_SCHOOL_SECONDARY_SQL, school, [source, period, has_exam]),
        "serve_school_technical": (SERVE_SCHOOL_TECHNICAL_SQL, school, [period, has_exam, offer]),
        "serve_school_combined": (SERVE_SCHOOL_COMBINED_SQL, school, [source, period, has_exam, offer, both]),
    }
    parts = []
    for name, (_, keys, accepted) in models.items():
        start = f"SELECT '{name}' AS tabela"
        parts += [f"{start}, 'nao_nulo' AS regra, '{k}' AS coluna, '\\N' AS valor, count(*)::BIGINT AS n FROM {name} "
                  f"WHERE {k} IS NULL HAVING count(*) > 0" for k in keys]
        parts.append(f"{start}, 'chave_unica', '{'|'.join(keys)}', {_text_key(keys)}, count(*)::BIGINT FROM {name} "
                     f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")
        parts += [f"{start}, 'valor_aceito', '{c}', {c}::VARCHAR, count(*)::BIGINT FROM {name} WHERE {c} NOT IN ({values}) GROUP BY {c}"
                  for c, values in accepted]
    stored = ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, (sql, _, _) in models.items())
    return f"WITH {stored}\n" + "\nUNION ALL\n".join(parts)


CHECK_MODEL_RULES_SQL = _check_model_rules_sql()

RUN_QUALITY_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS verificacao, count(*)::BIGINT AS linhas_violadas, count(*) = 0 AS aprovado FROM ({sql}) x"
    for name, sql in (
        ("check_not_null", CHECK_NOT_NULL_SQL), ("check_unique_keys", CHECK_UNIQUE_KEYS_SQL),
        ("check_accepted_values", CHECK_ACCEPTED_VALUES_SQL), ("check_relationships", CHECK_RELATIONSHIPS_SQL),
        ("check_ranges", CHECK_RANGES_SQL), ("check_band_ranges", CHECK_BAND_RANGES_SQL),
        ("check_row_counts", CHECK_ROW_COUNTS_SQL), ("check_coverage", CHECK_COVERAGE_SQL),
        ("check_structural_nulls", CHECK_STRUCTURAL_NULLS_SQL), ("check_reconciliation", CHECK_RECONCILIATION_SQL),
        ("check_staged_measures", CHECK_STAGED_MEASURES_SQL), ("check_municipal_rollups", CHECK_MUNICIPAL_ROLLUPS_SQL),
        ("check_model_rules", CHECK_MODEL_RULES_SQL),
    )
)

SCHOOL_TURNOVER_SQL = f"""
WITH s AS (SELECT ano, id_escola, min(id_municipio) AS m, coalesce(max(qt_mat_med_compat), 0) AS pupils
           FROM ({BUILD_SCHOOL_YEAR_SQL}) x WHERE ano IS NOT NULL GROUP BY ano, id_escola),
years AS (SELECT unnest(range(2020, 2026))::INTEGER AS ano),
places AS (SELECT y.ano, s.m FROM years y JOIN s ON s.ano IN (y.ano, y.ano - 1) GROUP BY y.ano, s.m)
SELECT p.ano, p.m,
  (SELECT count(*) FROM s WHERE s.ano = p.ano AND s.m = p.m),
  (SELECT count(*) FROM s WHERE s.ano = p.ano AND s.m = p.m AND (s.ano - 1, s.id_escola) NOT IN (SELECT (o.ano, o.id_escola) FROM s o)),
  (SELECT count(*) FROM s WHERE s.ano = p.ano - 1 AND s.m = p.m AND (s.ano + 1, s.id_escola) NOT IN (SELECT (o.ano, o.id_escola) FROM s o)),
  (SELECT count(*) FROM s JOIN s o ON o.id_escola = s.id_escola AND o.ano = s.ano - 1 AND o.m <> s.m WHERE s.ano = p.ano AND s.m = p.m),
  (SELECT count(*) FROM s JOIN s o ON o.id_escola = s.id_escola AND o.ano = s.ano + 1 AND o.m <> s.m WHERE s.ano = p.ano - 1 AND s.m = p.m),
  (SELECT coalesce(sum(pupils), 0)::BIGINT FROM s WHERE s.ano = p.ano - 1 AND s.m = p.m
     AND (s.ano + 1, s.id_escola) NOT IN (SELECT (o.ano, o.id_escola) FROM s o))
FROM places p"""

TECHNICAL_AREA_REPORT_SQL = f"""
WITH c AS (SELECT *, id_area_curso_profissional AS area FROM ({LAND_TECHNICAL_COURSES_SQL}) x WHERE ano IS NOT NULL),
names AS (SELECT area, trim(no_area_curso_profissional) AS no_area,
            row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, trim(no_area_curso_profissional)) AS place
          FROM c WHERE trim(no_area_curso_profissional) <> '' GROUP BY 1, 2),
t AS (SELECT ano, area, count(DISTINCT id_escola) AS schools, count(DISTINCT co_curso_educ_profissional) AS courses,
        sum(coalesce(qt_mat_curso_tec, 0))::BIGINT AS pupils FROM c GROUP BY ano, area),
p AS (SELECT t.*, pupils / nullif((SELECT sum(pupils) FROM t o WHERE o.ano = t.ano), 0)::DOUBLE AS share FROM t)
SELECT p.ano, p.area, names.no_area, p.schools, p.courses, p.pupils, p.share, p.share - o.share
FROM p LEFT JOIN names ON names.area IS NOT DISTINCT FROM p.area AND place = 1
LEFT JOIN p o ON o.area IS NOT DISTINCT FROM p.area AND o.ano = p.ano - 1"""
