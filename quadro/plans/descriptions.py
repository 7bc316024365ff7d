"""Descriptions of the published columns, spelt out from the parts of their names."""

from __future__ import annotations

import re
from collections.abc import Iterable

# What each part of a column name stands for. Parts that are plain words stand for themselves.
PARTS = {
    "qt": "quantidade de", "prop": "proporção de", "in": "indicador:", "tp": "tipo de", "id": "identificador de", "no": "nome de",
    "sg": "sigla de", "tem": "indicador de presença:", "mat": "matrículas", "doc": "docentes", "tur": "turmas", "gest": "gestores",
    "adm": "administrativa", "alfabetizacao": "alfabetização", "amazonia": "Amazônia", "area": "área", "areas": "áreas", "arti": "articulado",
    "bas": "educação básica", "cienc": "ciências da natureza", "ciencias": "ciências", "compat": "compatível entre anos",
    "computacao": "computação", "conc": "concomitante", "ct": "curso técnico", "delta": "variação desde a edição anterior de",
    "dependencia": "dependência", "disc": "disciplina", "domicilios": "domicílios", "ead": "ensino a distância", "eb": "educação básica",
    "edicao": "edição", "educ": "educação", "eja": "educação de jovens e adultos", "em": "ensino médio", "ens": "ensino",
    "espec": "especialização em", "fund": "ensino fundamental", "hab": "habitantes", "historico": "histórico", "huma": "ciências humanas",
    "ibge": "IBGE", "ifa": "itinerário formativo de aprofundamento", "iftp": "itinerário de formação técnica e profissional",
    "indice": "índice de", "indigena": "indígena", "inf": "educação infantil", "info": "informática", "informatica": "informática",
    "int": "tempo integral", "itinerario": "itinerário", "lab": "laboratório de", "laboratorio": "laboratório de", "ling": "linguagens",
    "localizacao": "localização", "mate": "matemática", "matriculas": "matrículas", "media": "média de", "mediacao": "mediação",
    "med": "ensino médio", "medio": "médio", "municipio": "município", "nao": "não", "nem": "novo ensino médio", "nivel": "percentual no nível",
    "nm": "normal/magistério", "periodo": "período", "pib": "PIB", "populacao": "população", "prof": "educação profissional",
    "profissiona": "profissionalizante", "qp": "qualificação profissional", "razao": "razão por", "regiao": "região", "saeb": "Saeb",
    "subs": "subsequente", "tec": "técnico", "tecn": "técnica", "tecnicas": "técnicas", "tecnico": "técnico", "tecnicos": "técnicos",
    "territorio": "território", "uf": "unidade da federação", "vigencia": "vigência",
    "lp": "língua portuguesa", "mt": "matemática",
}
PLAIN = set("""
alfabetizada ano aprendizagem aprofundamento base biblioteca calculada canonica capita capital censo centroide ciclo com componente contexto
curso cursos de detalhada distintas distintos docente e entidade envelhecimento escola escolas esportes estaduais federais flag fonte formativo
idade integral internet legal leitura mediana mesmo mil municipais nome oferta oficinas ordem padronizado per por presencial privadas
profissional profissionalizante projeto quadra quilombola referencia regular rurais sala salas semipresencial sexo sigla taxa tempo terra total
turma urbanas utilizadas vida
""".split())
# Parts with another meaning after the first place.
LATER = {"prop": "propedêutico", "no": "no"}


class UndescribedColumnError(ValueError):
    """A published column has a part without a meaning, or a meaning has no column."""


def describe(columns: Iterable[str]) -> dict[str, str]:
    """A description per column. Fails if a part of a name is unknown."""
    found, unknown = {}, set()
    for column in columns:
        words = []
        for i, part in enumerate(re.findall(r"[a-z]+|[0-9]+", column)):
            if i and part in LATER:
                words.append(LATER[part])
            elif part in PARTS or part in PLAIN or part.isdigit():
                words.append(PARTS.get(part, part))
            else:
                unknown.add(f"{column}: {part}")
        text = " ".join(words)
        found[column] = text[:1].upper() + text[1:]
    if unknown:
        raise UndescribedColumnError(f"no description for {sorted(unknown)}")
    return found


def unused_parts(columns: Iterable[str]) -> set[str]:
    """Parts that are described but occur in no column."""
    return (set(PARTS) | PLAIN) - {part for c in columns for part in re.findall("[a-z]+", c)}
