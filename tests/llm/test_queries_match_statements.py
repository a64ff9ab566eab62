"""Compare corpus queries that have a SQL equivalent with their reference SQL in DuckDB."""

import duckdb
import pytest

from chronomart.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.embedding_components, statements.EMBEDDING_COMPONENTS),
    ],
    ids=["benchmark_contamination", "embedding_components"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
                table_name
            )
        expected = conn.sql(statement)
        result_df = query(spark, str(data_dir))
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
