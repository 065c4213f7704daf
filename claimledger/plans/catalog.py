"""Look up jobs and their SQL files by name."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in the `jobs` modules, keyed by name."""
    jobs = {}
    for file in sorted(_PLANS_DIR.glob("*/jobs.py")):
        module = importlib.import_module(f"{__package__}.{file.parent.name}.jobs")
        for name, function in vars(module).items():
            if inspect.getmodule(function) is module and not name.startswith("_"):
                jobs[name] = function
    return jobs


def has_sql(name: str) -> bool:
    return any(_PLANS_DIR.glob(f"*/{name}.sql"))


def load_sql(name: str) -> str:
    """Return the DuckDB query in `<name>.sql`, with its `-- uses:` dependencies prepended as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (file,) = _PLANS_DIR.glob(f"*/{cte_name}.sql")
        sql = file.read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
