import duckdb
import pytest

from pixloom.llm import queries, queries_sql
from tests.comparing import assert_same_rows

SQL_BY_QUERY = {
    queries.archive_round_trip: queries_sql.ARCHIVED_RECORDS_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
