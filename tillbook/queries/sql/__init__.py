"""DuckDB SQL equivalents of the queries, over views named after the data directory's tables.

A template references another's result as ``{{name}}``. The files in ``steps`` are reusable
fragments. Some read ``{{input}}`` and can be chained, as in ``{{raw_feed|typed|judged}}``.
"""

import re
from importlib.resources import files

_REFERENCE_PATTERN = re.compile(r"\{\{([\w|]+)\}\}")


def has_sql(query_name: str) -> bool:
    """Return whether the query has a SQL template."""
    return files(__name__).joinpath(f"{query_name}.sql").is_file()


def render_sql(query_name: str) -> str:
    """Render the query's SQL with its dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def register_cte(chain: str) -> str:
        alias = f"{chain.replace('|', '_')}_rows"
        if alias not in ctes:
            upstream, _, name = chain.rpartition("|")
            path = f"{name}.sql" if has_sql(name) else f"steps/{name}.sql"
            template = files(__name__).joinpath(path).read_text(encoding="utf-8")
            ctes[alias] = _REFERENCE_PATTERN.sub(
                lambda match: register_cte(
                    upstream if match[1] == "input" else match[1]
                ),
                template,
            )
        return alias

    result_alias = register_cte(query_name)
    cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {result_alias}"
