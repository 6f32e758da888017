"""The named queries, and the SQL that states what they return.

A query is a function of a session and a source of raw tables. Many have a ``NAME.sql`` file beside
their module: a plain statement of the same result in DuckDB's dialect, which tests compare with.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache, wraps
from pathlib import Path

from pyspark.sql import DataFrame

from tillvoice.settings import DEFAULT_SETTINGS, Settings

Query = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """List a function under its own name, and have it run as of each call by default."""

    @wraps(function)
    def run(spark, source, settings=DEFAULT_SETTINGS, *more, **options) -> DataFrame:
        settings = Settings() if settings is DEFAULT_SETTINGS else settings
        return function(spark, source, settings, *more, **options)

    _QUERIES[function.__name__] = run
    return run


def all_queries() -> dict[str, Query]:
    """Every survey query of the library, by name."""
    for part in "plans", "streaming":
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / part)], f"{__package__}.{part}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Every SQL file of the library, by the name of the relation that it defines."""
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def standalone_sql(name: str) -> str:
    """The SQL of `name`, with the other SQL files that it reads from inlined ahead of it."""
    texts: dict[str, str] = {}

    def include(relation: str) -> None:
        text = sql_files()[relation].read_text(encoding="utf-8")
        for used in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if used in sql_files() and used not in texts:
                include(used)
        texts[relation] = text

    include(name)
    relations = ",\n".join(
        f"{relation} AS (\n{text})" for relation, text in texts.items()
    )
    return f"WITH {relations}\nSELECT * FROM {name}"
