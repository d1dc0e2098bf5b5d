"""Document table fixtures for the corpus operator tests."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus


@pytest.fixture(scope="session")
def documents(spark):
    """Provide `documents(rows)`, which builds a DataFrame with extra, collision-prone columns."""

    def make_documents(rows):
        arrow_table = spark.createDataFrame(rows, corpus.SCHEMA).toArrow()
        extra_columns = (
            F.lit(f"own {name}").alias(name) for name in corpus.CONFLICTING_COLUMN_NAMES
        )
        return (
            spark.createDataFrame(arrow_table, corpus.SCHEMA)
            .coalesce(3)
            .select("*", *extra_columns)
        )

    return make_documents


@pytest.fixture(scope="session")
def odd_docs(documents):
    return documents(corpus.make_edge_case_rows())


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir):
    return [
        tuple(row)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]


@pytest.fixture
def saved(documents, tmp_path):
    """Provide `saved(rows, name=df, ...)`, which writes the documents and any extra tables.

    The function returns the folder that contains the Parquet output.
    """

    def write_tables(rows, **tables):
        for name, df in {"documents": documents(rows), **tables}.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def assert_as_sql(sample_dir):
    """Provide `assert_as_sql(result_df, sql)`, which compares with DuckDB on the sample tables."""

    def assert_matches_duckdb(result_df, sql):
        with duckdb.connect() as connection:
            for table in ("documents", "labels", "benchmark"):
                connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(
                    table
                )
            expected = connection.sql(sql)
            assert result_df.columns == expected.columns
            assert (
                Counter(result_df.collect())
                == Counter(expected.fetchall())
                != Counter()
            )

    return assert_matches_duckdb
