"""Reference DuckDB SQL defining each corpus query's expected result. Not designed to scale."""

from importlib import resources


def get_sql_definition(query_name: str) -> str:
    """Return a query's reference SQL, which expects each table as a view of the same name."""
    return (resources.files("apron.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
