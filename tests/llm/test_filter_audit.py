"""The filter audit against plain Python and against SQL."""

import random
import re

import duckdb
import pytest

from tests.conftest import assert_same_rows
from writerscope.llm import filter_audit


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))


@pytest.mark.parametrize("block", [1, 2, 7, 1 << 20])
def test_counts_do_not_depend_on_the_block_size(monkeypatch, block):
    monkeypatch.setattr(filter_audit, "BLOCK_BYTES", block)
    rng = random.Random(block)
    texts = ["", " ", "a", " a", "a ", "É x \U0001F600", "A|b\x0bA|b"]
    texts += ["".join(rng.choice(" \n\tabAB#é漢") for _ in range(rng.randrange(60))) for _ in range(200)]
    for text in texts:
        assert filter_audit.count_text(text.encode()) == plain_counts(text)


def test_audit_agrees_with_sql(spark, data_dir, same_rows):
    same_rows(filter_audit.filter_audit(spark, data_dir), filter_audit.FILTER_AUDIT_SQL)


def test_odd_rows(spark):
    """Repeated rows, NULLs in every column, a very long text, and other columns that carry the operator's own names."""
    long_text = "word " * 700_000
    rows = [(1, "same text", "en", "x"), (1, "same text", "en", "x"), (2, "same text", "en", "x"), (3, None, None, None),
            (4, "", "en", "x"), (None, "same text", "de", "x"), (5, long_text, "en", "x"), (6, long_text, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame([(2, 1, 0), (2, None, 1), (5, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_orders(filter_audit.failure_sets(docs, labels))
    con = duckdb.connect()
    documents, labels = docs.toPandas().astype({"doc_id": "Int64"}), labels.toPandas().astype("Int64")
    con.register("documents", documents)
    con.register("labels", labels)
    assert_same_rows(got, con, filter_audit.FILTER_AUDIT_SQL)
    copies = {r.part: r.removed for r in got.where("filter_order = 'EABCD' AND step = 1").collect()}
    assert copies == {"en": 3, "de": 0, "": 0}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_orders(filter_audit.failure_sets(docs, labels)).count() == 0
