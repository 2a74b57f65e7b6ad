"""Reference SQL implementations of the queries, run in DuckDB over views of the Bronze tables.

Each package keeps its statements in its own `sql` directory. They favor readability over scalability
and are used only by the tests, to verify the results of the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_QUOTED = r"\x27[^\x27]*\x27|\x22[^\x22]*\x22"
_PATTERNS = {
    "iso_date": r"'([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d'",
    "number": f"' *{_DECIMAL} *'",
    "padding": r"'^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$'",
    "rate_entry": rf"'\s*({_QUOTED})\s*:\s*({_QUOTED}|None|{_DECIMAL})\s*'",
    "levels": """(MAP {
        'il': 'Independent Living', 'independent': 'Independent Living',
        'independent living': 'Independent Living',
        'al': 'Assisted Living', 'assisted': 'Assisted Living', 'assisted living': 'Assisted Living',
        'mc': 'Memory Care', 'memory': 'Memory Care', 'memory care': 'Memory Care'
    })""",
}


def load_sql(package: str, name: str) -> str:
    """Load `sql/{name}.sql` from a package and substitute the shared patterns."""
    return Template(
        (files(package) / "sql" / f"{name}.sql").read_text("utf-8")
    ).safe_substitute(_PATTERNS)


def statement(package: str, name: str) -> str:
    """Build a runnable query from a package's SQL file, prepending the cleaned star schema and shared CTEs."""
    shared_ctes = ",\n".join(
        load_sql("carelake", sql_name).rstrip()
        for sql_name in ("cleaned_star", "shared_steps")
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{load_sql(package, name)})"
