"""Jobs bound to a folder of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns the job's result as a
DataFrame; functions named ``run_*`` also write their outputs to a given folder.
``reference_sql(name)`` returns the DuckDB SQL kept beside a job as its independent
check, where SQL can state the result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL file ``<name>.sql`` kept in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
