"""Language-model scores: counts against plain Python, proper probabilities, and better than word counts on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest

from writerscope.llm import lm_scoring
from writerscope.llm.log_bilinear import BLOCK_BYTES, END, Predictions, token_blocks
from writerscope.llm.texts import read_table

SCHEMA = "doc_id long, text string, word string, copies int"


def tokens(text):
    return (text or "").encode().lower().split() + [END]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """A repeated row, two texts with one id, NULLs, a very long text, one-letter words and columns with the operator's names."""
    texts = [(1, "The cat sat."), (1, "The cat sat."), (1, "another text"), (2, None), (3, ""), (None, "no id the"),
             (4, "the " * 400_000 + "End"), (5, "É é a b c a"), (6, "the cat  ran\x0bOFF\n"), (7, "unseen words")]
    return spark.createDataFrame([(i, t, "x", 9) for i, t in texts], SCHEMA)


@pytest.mark.parametrize("common", [200_000, 2, 0])
def test_counts_do_not_depend_on_the_words_in_memory(spark, odd_docs, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "MAX_COMMON", common)
    learned = odd_docs.where("doc_id IS NULL OR doc_id < 7")
    counts = Counter(t for r in learned.collect() for t in tokens(r.text))
    total = sum(counts.values())
    want = [(r.doc_id, len(tokens(r.text)), sum(counts[t] > 0 for t in tokens(r.text)), total,
             sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(r.text)))
            for r in odd_docs.collect()]
    got = [tuple(r)[:5] for r in lm_scoring.lm_scores(odd_docs, learned).collect()]
    order = lambda r: (r[0] or 0, r[1], r[4])
    for g, w in zip(sorted(got, key=order), sorted(want, key=order), strict=True):
        assert g == pytest.approx(w)


def test_probabilities_add_up(spark, odd_docs):
    """After any two words, all known words and one unseen word for each shared symbol have probability 1 together."""
    counts = lm_scoring.count_words(odd_docs.where("doc_id < 7")).cache()
    vocabulary, _ = lm_scoring.build_vocabulary(counts)
    vectors = lm_scoring.train(odd_docs, vocabulary)
    predictions, size = Predictions(*vectors), len(vocabulary.masses)
    one, two = np.meshgrid(range(size), range(size))
    every = sum(np.exp(predictions.log_probability(one, two, np.full_like(one, s))) for s in range(size))
    assert np.allclose(every, 1, atol=1e-4)


def test_words_without_a_symbol_share_one_exactly(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "WORD_SYMBOLS", 3)
    monkeypatch.setattr(lm_scoring, "ENDING_SYMBOLS", 2)
    counts = lm_scoring.count_words(odd_docs.where("doc_id < 7"))
    vocabulary, _ = lm_scoring.build_vocabulary(counts)
    shares = np.zeros(len(vocabulary.masses))
    for r in counts.collect():
        symbol = vocabulary.read([bytes(r.word)])[1][0]
        if symbol >= vocabulary.alone:
            shares[symbol] += (r["count"] + 0.1) * 10 ** vocabulary.log_share[symbol]
    unseen = 0.1 * 10 ** vocabulary.log_share[vocabulary.alone:]
    assert np.allclose(shares[vocabulary.alone:] + unseen, 1)


def test_better_than_word_counts_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    got = lm_scoring.document_scores(spark, data_dir).toPandas()
    assert len(got) == docs.count()
    unseen = got[got.held_out]
    assert 0 < len(unseen) < len(got) / 5
    assert unseen.score.sum() > 0.97 * unseen.base_score.sum()
    assert (unseen.score > unseen.base_score).mean() > 0.9


def test_no_documents(spark, odd_docs):
    none = odd_docs.where("copies < 0")
    assert lm_scoring.lm_scores(none, odd_docs).count() == 0
    rows = lm_scoring.lm_scores(odd_docs, none).collect()
    assert len(rows) == 10 and {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)}
    assert all(math.isfinite(r.score) for r in rows)


def test_long_texts_are_read_in_blocks():
    text = b"Word " * (BLOCK_BYTES // 2) + b"x" * (2 * BLOCK_BYTES) + b" end"
    blocks = list(token_blocks(text))
    assert len(blocks) > 2 and sum(blocks, []) == text.lower().split() + [END]
