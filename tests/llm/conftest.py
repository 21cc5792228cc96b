import pytest

from parcelframe.llm.corpus import tokenizer_file


@pytest.fixture(scope="session")
def documents(spark):
    """Turn {doc_id: text} into a table with further columns, some of them named like results."""
    def build(texts):
        rows = [(i, t, None, "made up") for i, t in texts.items()]
        return spark.createDataFrame(rows, "doc_id long, text string, kept string, score string")
    return build


@pytest.fixture(scope="session")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")
