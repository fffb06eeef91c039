import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyloom.llm.encoding import tokenizer_path
from tallyloom.llm.recipes import TOKENIZER_FILE
from tallyloom.sources.tables import table_path


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def sample_table(sample_dir):
    """Return a function that reads a sample corpus table as a list of dictionaries."""
    return lambda name: pq.read_table(table_path(sample_dir, name)).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_table):
    return {row["doc_id"]: row["text"] for row in sample_table("documents")}


@pytest.fixture(scope="session")
def library():
    """Load the reference tokenizer for token budgets directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
