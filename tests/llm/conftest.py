import os
import uuid

import pytest

# Rows made up for the tests: nulls in every column, empty, blank and very long texts, ties and repeats.
ODD_TEXTS = ["", None, " \n\t ", "one", "one two", "One  two\nthree four", "one two three four", "onetwothreefour",
             "déjà vu 漢字 😀", "word " * 30_000, "x" * 60_000, "one two", "a\x00b <|endoftext|> <s>"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def table(spark, scratch):
    """Write rows as a stored table of two files and read it back."""

    def write(rows, schema):
        path = os.path.join(scratch, uuid.uuid4().hex)
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(path)
        return spark.read.parquet(path)

    return write


@pytest.fixture()
def odd_documents(table):
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 2}" if k % 5 else None, None) for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[4], (None, "one two", None, None, None), (None, None, None, None, None), (3, "another text", None, "s1", 4)]
    return table(rows, DOCUMENTS)


@pytest.fixture()
def crowded(odd_documents):
    """Odd documents with further columns named like results and helpers of the operators."""
    from pyspark.sql import functions as F

    names = ["id", "score", "sha", "best", "copies", "kept", "print", "node", "root", "shard", "slot", "copy", "label",
             "rate", "steps", "row", "start", "length", "sequence_id", "n_tokens"]
    return odd_documents.withColumns({n: F.lit("other") for n in names})


@pytest.fixture()
def no_documents(table):
    return table([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
