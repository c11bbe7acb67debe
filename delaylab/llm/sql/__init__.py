"""What the corpus jobs return, stated in plain DuckDB SQL without regard to cost. The tests compare the two."""

from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """The names of the jobs that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def read_job_sql(job: str) -> str:
    return files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
