"""Every query with a plain SQL equivalent returns the same schema and rows as the SQL."""

import pyarrow as pa
import pytest

from flowcast.catalog import QUERIES
from flowcast.plain_sql import plain_sql
from tests.support.compare import assert_same_rows, run_sql

SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if plain_sql(query)]


def type_name(data_type):
    return (
        f"list of {type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def get_column_types(table):
    return [(field.name, type_name(field.type)) for field in table.schema]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_plain_sql(spark, data_dir, name):
    expected = run_sql(plain_sql(QUERIES[name]), data_dir)
    actual = QUERIES[name](spark, data_dir).toArrow()
    assert expected.num_rows > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
