"""DuckDB SQL pieces for cell ids, used by the reference SQL of the jobs.

The reference SQL states what a job returns, independently of how the Spark
job computes it; tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

PENTAGON_LIST = "4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117"


def trimmed(t: str) -> str:
    """Text with leading and trailing spaces, tabs and line breaks removed."""
    return f"trim({t}, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))"


def id_number(t: str) -> str:
    """64-bit number of id text: 15 hex digits as hex, else all digits as decimal, else null."""
    s = trimmed(t)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9a-fA-F]{{15}}') THEN ('0x' || {s})::UBIGINT::BIGINT "
        f"WHEN regexp_full_match({s}, '[0-9]+') AND TRY_CAST({s} AS HUGEINT) <= 9223372036854775807 "
        f"THEN TRY_CAST({s} AS HUGEINT)::BIGINT END)"
    )


def hex_number(t: str) -> str:
    s = trimmed(t)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9a-fA-F]{{15}}') THEN ('0x' || {s})::UBIGINT::BIGINT END)"


def res_of(x: str) -> str:
    return f"(({x} >> 52) & 15)"


def valid(x: str) -> str:
    """True when the number names a valid H3 cell."""
    r = res_of(x)
    digits = f"list_transform(range(1, 16), lambda i: (({x} >> (45 - 3 * i)) & 7))"
    return (
        f"({x} >= 0 AND (({x} >> 59) & 15) = 1 AND (({x} >> 56) & 7) = 0 AND (({x} >> 45) & 127) < 122 "
        f"AND list_bool_and(list_transform(range(1, 16), lambda i: CASE WHEN i <= {r} "
        f"THEN (({x} >> (45 - 3 * i)) & 7) <= 6 ELSE (({x} >> (45 - 3 * i)) & 7) = 7 END)) "
        f"AND NOT coalesce(((({x} >> 45) & 127) IN ({PENTAGON_LIST}) "
        f"AND list_filter(list_slice({digits}, 1, {r}), lambda d: d <> 0)[1] = 1), false))"
    )


def cell_of(t: str) -> str:
    """Valid cell id of id text (hex or decimal), else null."""
    n = id_number(t)
    return f"(CASE WHEN coalesce({valid(n)}, false) THEN {n} END)"


def hex_cell_of(t: str) -> str:
    n = hex_number(t)
    return f"(CASE WHEN coalesce({valid(n)}, false) THEN {n} END)"


def parent(x: str, r: str) -> str:
    """Ancestor of ``x`` at level ``r`` (null when ``r`` is negative or finer than ``x``)."""
    return (
        f"(CASE WHEN ({r}) >= 0 AND ({r}) <= {res_of(x)} THEN "
        f"({x} & ~(15::BIGINT << 52)) | (({r})::BIGINT << 52) | ((1::BIGINT << (45 - 3 * ({r}))) - 1) END)"
    )


def hex_text(x: str) -> str:
    return f"lower(printf('%015x', {x}))"


def clean_cells_cte(src: str = "cell_rows") -> str:
    """``clean``: one row per dataset and valid cell with its largest positive value, and ``res``."""
    c = cell_of("h3index")
    return (
        f"clean AS (SELECT dataset, cell AS h3index, {res_of('cell')}::INTEGER AS res, max(value) AS value "
        f"FROM (SELECT dataset, {c} AS cell, value FROM {src}) "
        f"WHERE cell IS NOT NULL AND value > 0 AND NOT isnan(value) GROUP BY dataset, cell)"
    )


def finest_cte() -> str:
    """``finest``: clean cells at their dataset's finest level (needs ``clean``)."""
    return (
        "finest AS (SELECT c.* FROM clean c JOIN (SELECT dataset, max(res) AS f FROM clean GROUP BY dataset) m "
        "ON c.dataset = m.dataset AND c.res = m.f)"
    )


def pick_layer_column(name: str, columns: list[str]) -> str:
    branches = " ".join(f"WHEN '{c}' THEN {c}::DOUBLE" for c in columns)
    return f"(CASE {name} {branches} END)"


LAYER_COLUMNS = ["res", "population", "elevation_m", "rainfall_mm", "tree_cover", "night_lights", "built_up"]
LAYER_VALUE_COLUMNS = LAYER_COLUMNS[1:]
