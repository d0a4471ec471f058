"""Reference SQL (DuckDB dialect) stating what the checks of the input tables return."""

from kiln.plans.integrity import REFERENCES

_LISTS = {"normal_data", "outliers", "papers"}


def _check(source: str, target: str) -> str:
    (table, column), (keys, key) = source.split("."), target.split(".")
    value = f"unnest({column})" if column in _LISTS else column
    missing = f"v NOT IN (SELECT {key} FROM {keys} WHERE {key} IS NOT NULL)"
    return f"""
SELECT '{source}' AS source, '{target}' AS target, count(v) AS n_values,
       count(v) FILTER (WHERE {missing}) AS n_missing, count(DISTINCT v) FILTER (WHERE {missing}) AS n_missing_keys
FROM (SELECT {value} AS v FROM {table})"""


REFERENCE_INTEGRITY_SQL = "\nUNION ALL".join(_check(s, t) for s, t in REFERENCES)
