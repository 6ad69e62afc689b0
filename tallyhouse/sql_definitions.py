"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each package keeps its definitions in its ``sql`` folder. They are written for clarity rather than scale, and the
tests compare the Spark jobs against them. A file declares its dependencies in a ``-- uses:`` line, where
``merged_NAME`` evaluates definition NAME over the orders with the order changes applied, and
``rescheduled_NAME`` evaluates it over the fulfillment rows with the fulfillment changes applied.
"""

import re
from functools import cache
from pathlib import Path

from tallyhouse.functions.parsing import FIRST_DAY, LAST_DAY, NULL_MARKERS

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)
# Maps each prefix to the definition that replaces a source table and the CTE that substitutes it.
_VARIANTS = {
    "merged": (
        "merge_order_changes",
        "erp_orders AS (SELECT * EXCLUDE (last_change_id) FROM merge_order_changes)",
    ),
    "rescheduled": (
        "current_fulfillment",
        "erp_fulfillment AS (FROM current_fulfillment)",
    ),
}

# Macros for parsing raw strings; @ is the argument placeholder.
_STRIP_TEMPLATE = r"regexp_replace(@, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')"
_MISSING_VALUES = ("", *NULL_MARKERS)
_MACROS = {
    "strip_spaces": _STRIP_TEMPLATE,
    "unless_missing": f"CASE WHEN @ NOT IN {_MISSING_VALUES} THEN @ END",
    "clean_text": f"CASE WHEN {_STRIP_TEMPLATE} NOT IN {_MISSING_VALUES} THEN {_STRIP_TEMPLATE} END",
    "read_number": (
        f"CASE WHEN regexp_full_match({_STRIP_TEMPLATE}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({_STRIP_TEMPLATE} AS DOUBLE)) THEN TRY_CAST({_STRIP_TEMPLATE} AS DOUBLE) END"
    ),
    "read_date": (
        f"CASE WHEN regexp_full_match({_STRIP_TEMPLATE}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') "
        f"AND TRY_CAST({_STRIP_TEMPLATE} AS DATE) BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}' "
        f"THEN TRY_CAST({_STRIP_TEMPLATE} AS DATE) END"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(((?:[^()]|\([^()]*\))*)\)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _get_definition(name: str) -> str:
    prefix, _, base_name = name.partition("_")
    if prefix in _VARIANTS:
        dependency, override_cte = _VARIANTS[prefix]
        return f"-- uses: {dependency}\nWITH {override_cte}\nFROM ({build_statement(base_name)})\n"
    return _load_sql_files()[name]


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_get_definition(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def is_defined(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates, trained models and file parsing have none."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over views named after the source tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_USES_PATTERN.sub('', _get_definition(cte))})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].replace("@", match[2]),
        f"WITH {ctes}\nFROM {name}",
    )
