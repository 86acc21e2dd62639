"""Independent reference implementations of the built-in jobs in DuckDB SQL.

Each file in `sql/` computes one job's result over views named after the tables, using the shared CTEs in
`sql/shared/`. The queries are brute force and meant for validating the jobs on small datasets; no job runs them.
"""

from importlib.resources import files


def load_equivalent_sql(name: str) -> str:
    """Return the query in `sql/<name>.sql` with the shared CTEs prepended."""
    sql_dir = files(__package__) / "sql"
    shared_ctes = ",\n".join(
        (sql_dir / "shared" / f"{part}.sql").read_text()
        for part in ("messages", "changes")
    )
    return (
        f"WITH {shared_ctes}\nSELECT * FROM (\n{(sql_dir / f'{name}.sql').read_text()})"
    )
