import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from atalaya.llm.__main__ import parse_args, run
from atalaya.llm.queries import equivalent_sql
from atalaya.llm.tables import SCHEMAS
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.mark.parametrize("name", sorted(equivalent_sql()))
def test_cli_query_matches_equivalent_sql(spark, tmp_path, name):
    data_dir = get_sample_data_dir("sf0.001")
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = pa.table(connection.sql(equivalent_sql()[name]))
    run(spark, parse_args([name, data_dir, "--output", str(tmp_path / name)]))
    actual = pq.read_table(tmp_path / name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
