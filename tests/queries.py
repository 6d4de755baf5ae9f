"""Discover the built-in queries and compare their results with reference SQL run in DuckDB."""

import importlib
import inspect
import pkgutil

import duckdb

from gistmill import plans
from gistmill.sources.corpus import SCHEMAS
from tests.support import assert_same_rows

_MODULES = {
    name: importlib.import_module(f"{plans.__name__}.{name}")
    for _, name, _ in pkgutil.iter_modules(plans.__path__)
}

QUERIES = {
    name: function
    for module_name, module in _MODULES.items()
    if not module_name.endswith("_sql")
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SQL_STATEMENTS = {
    name: statement
    for name, function in QUERIES.items()
    if (
        statement := getattr(
            _MODULES.get(f"{function.__module__.rpartition('.')[2]}_sql"),
            name.upper(),
            None,
        )
    )
}


def run_reference_sql(data_dir, query_name):
    """Run a query's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(SQL_STATEMENTS[query_name])
        return result.columns, result.fetchall()


def assert_matches_sql(spark, data_dir, query_name):
    actual_df, (expected_columns, expected_rows) = QUERIES[query_name](
        spark, data_dir
    ), run_reference_sql(data_dir, query_name)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)
