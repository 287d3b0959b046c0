import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import CLASHING_COLUMNS, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    documents = spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA).coalesce(3)
    return documents.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS_SCHEMA).coalesce(1)
