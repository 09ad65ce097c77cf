"""Reference queries in plain DuckDB SQL that define each job's expected result.

Each package has one file per job in its `sql` folder. The queries reference the source tables by
name and the shared common table expressions (CTEs) in `stockflow/sql`. Tests compare job output
against them, so they are written for clarity rather than scale.
"""

import re
from importlib import resources

from stockflow.jobs import JOB_PACKAGES


def _read_sql_files(package: str) -> dict[str, str]:
    sql_dir = resources.files(package) / "sql"
    files = (
        sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if sql_dir.is_dir()
        else []
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def list_jobs_with_expected_sql() -> dict[str, str]:
    """Map the name of each job that has a reference query to its package."""
    return {
        name: package
        for package in JOB_PACKAGES
        for name in _read_sql_files(f"stockflow.{package}")
    }


def build_expected_sql(package: str, name: str) -> str:
    """Build query `name` from `package` (e.g. 'plans'), prepending the CTEs it depends on."""
    shared_ctes = _read_sql_files("stockflow")
    required_ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for relation in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if relation in shared_ctes and relation not in required_ctes:
                collect_ctes(shared_ctes[relation])
                required_ctes[relation] = shared_ctes[relation]

    query = _read_sql_files(f"stockflow.{package}")[name]
    collect_ctes(query)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in required_ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{query})" if required_ctes else query
    )
