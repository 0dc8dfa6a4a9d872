"""Column naming rules for the silver layer."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Silver naming convention: after upper-casing, each abbreviation is spelled out
# wherever it occurs in the name, in this order (Portuguese words: code, value,
# date, name, description, number, federative unit).
SILVER_NAME_RULES: tuple[tuple[str, str], ...] = (
    ("CD_", "CODIGO_"),
    ("VL_", "VALOR_"),
    ("DT_", "DATA_"),
    ("NM_", "NOME_"),
    ("DS_", "DESCRICAO_"),
    ("NR_", "NUMERO_"),
    ("_UF", "_UNIDADE_FEDERATIVA"),
)


class NameCollisionError(ValueError):
    """Two different input names map to the same output name."""


def normalize_name(name: str, rules: Sequence[tuple[str, str]] = SILVER_NAME_RULES) -> str:
    """Upper-case a name, then apply each substring replacement in order."""
    out = name.upper()
    for old, new in rules:
        out = out.replace(old, new)
    return out


def normalized_names(
    names: Iterable[str], rules: Sequence[tuple[str, str]] = SILVER_NAME_RULES
) -> list[tuple[str, str]]:
    """Pairs (original, normalized); raises when two originals collide."""
    pairs = [(n, normalize_name(n, rules)) for n in names]
    seen: dict[str, str] = {}
    for original, new in pairs:
        other = seen.get(new)
        if other is not None and other != original:
            raise NameCollisionError(f"columns {other!r} and {original!r} both become {new!r}")
        seen[new] = original
    return pairs


def normalize_columns(df: DataFrame, rules: Sequence[tuple[str, str]] = SILVER_NAME_RULES) -> DataFrame:
    """Rename every column at once (one projection) by the silver rules."""
    return df.toDF(*[new for _, new in normalized_names(df.columns, rules)])

