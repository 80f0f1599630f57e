"""Reference SQL queries for validating job results on a single machine with DuckDB.

Each query is stored next to its job as ``<job>.sql`` and is written for clarity, not for speed. It
reads the five feeds as tables of the same names, and may use the common views in ``views.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_job_sql_files() -> dict[str, Path]:
    """Return the paths of all reference SQL files, keyed by job name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/**/*.sql"))}


def with_common_views(query: str) -> str:
    """Prepend the common view definitions to a query so that it is ready to run."""
    views = (_PACKAGE_DIR / "views.sql").read_text(encoding="utf-8")
    return f"{views}\nSELECT * FROM (\n{query})"


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query, including the common views."""
    return with_common_views(find_job_sql_files()[job_name].read_text(encoding="utf-8"))
