"""Classifiers, licence, secret and benchmark scans, and packing, on made-up rows."""

import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from writerscope.llm import decontamination, licenses, packing, quality, secret_scan, toxicity
from writerscope.llm.packing_jobs import default_vocabulary


@pytest.mark.parametrize("module, scores, label, least", [
    (toxicity, toxicity.toxicity_scores, "toxic", 0.8), (quality, quality.quality_scores, "quality", 0.95)])
def test_held_out_documents_are_told_apart(spark, data_root, module, scores, label, least):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = scores(docs, labels.where(~module.held_out())).join(labels, "doc_id").where(module.held_out())
    rows = scored.select("score", F.col(label).alias("label")).collect()
    good, bad = ([r.score for r in rows if r.label == k] for k in (1, 0))
    wins = np.mean([a > b for a in good for b in bad])
    assert wins > least


def test_scores_without_labels_or_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.toxicity_scores(docs, labels).collect()} == {0.5}
    assert toxicity.without_toxic(docs, labels).count() == 3


def test_packing_round_trip(spark):
    rng = random.Random(1)
    texts = [None, "", "a b", "x" * 300] + [" ".join(rng.choice(("red", "Öl", "12", "!?")) for _ in range(rng.randrange(200)))
                                           for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = packing.pack(docs, default_vocabulary(), size=64, with_ids=True).collect()
    encoding = packing.load_encoding(default_vocabulary())
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for p in pieces for x in p.ids]
        assert ids == encoding.encode_ordinary(text or "") + [0]
        assert all(p.length == 64 for p in pieces[1:]) and [p.piece for p in pieces] == list(range(len(pieces)))
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for before, after in zip([(-1, 0, 0), *places], places):
        assert after[1] == (before[1] + before[2] if after[0] == before[0] else 0) and after[1] + after[2] <= 64
    assert len({p[0] for p in places}) <= -(-sum(p[2] for p in places) // 64) + 3


def test_plan_holds_every_length_once():
    rng = np.random.default_rng(2)
    counts = np.r_[0, rng.integers(0, 50, 128)]
    used = np.zeros(129, int)
    for content, times in packing.plan_sequences(counts, 128):
        assert sum(content) <= 128
        for n in content:
            used[n] += times
    assert (used == counts).all()
    assert packing.plan_sequences(np.zeros(129, int), 128) == []


def test_reordered_and_interrupted_benchmark_items_are_found(spark):
    item = "when the tide went out they found an old iron chest filled with letters nobody could read anymore"
    words = item.split()
    texts = [f"Intro. {item.upper()}! End.", " ".join(words[9:] + ["and", "then"] + words[:9]), " ".join(words[:5]),
             "nothing to see", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "read me")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.coverage for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert got == {(0, 7): 1.0, (1, 7): 1.0}
    assert decontamination.without_leaks(docs, benchmark).count() == 4
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_long_run_of_a_longer_item_is_a_leak(spark):
    item = [f"word{i}" for i in range(200)]
    texts = ["Before " + " ".join(item[50:63]) + " after", "Before " + " ".join(item[50:62]) + " after"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [tuple(r) for r in decontamination.leaked_items(docs, benchmark).collect()] == [(0, 7, 13 / 200)]


def test_licences_in_other_spelling(spark):
    isc = next(t for name, t in licenses.KNOWN_LICENSES if name == "ISC")
    texts = ["Copyright (c) 2020 Somebody\n" + isc.replace("\n", "  ").upper(), "Hello\n licensed under the apache licence version 2.0",
             "the MIT License is short", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    got = {(r.doc_id, r.license) for r in licenses.license_matches(docs, known).collect()}
    assert got == {(0, "ISC"), (1, "Apache-2.0")}


def test_licence_texts_in_any_layout(spark):
    texts = {name: text for name, text in licenses.KNOWN_LICENSES if name in ("MIT", "ISC") and len(text) > 200}
    heads = ["", "{} License\n\nCopyright (c) 2020 Somebody\n\n", "Copyright Somebody\n", "© 2020 Somebody\n"]
    rows = [(name, head.format(name) + textwrap.fill(" ".join(text.split()), width))
            for name, text in texts.items() for width in (60, 70, 76, 78, 79, 80, 100, 10_000) for head in heads]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    got = {(r.doc_id, r.license) for r in licenses.license_matches(docs, known).where("whole_text").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(rows)}


def test_forest_learns_false_alarms(spark):
    # Made-up keys: hexadecimal values after "token" are secrets, order numbers are not.
    rng = random.Random(0)
    texts = [f"set token {rng.getrandbits(80):020x} now" if i % 2 else f"order {rng.randrange(10**15):015d} shipped" for i in range(200)]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, source string")
    found = secret_scan.candidates(docs)
    labels = found.where("doc_id < 100").select("doc_id", "start", (F.col("doc_id") % 2).alias("label"))
    rows = secret_scan.find_secrets(docs, labels).where("doc_id >= 100").collect()
    assert len(rows) >= 95 and all(r.secret == bool(r.doc_id % 2) for r in rows)
    assert {r.secret for r in secret_scan.find_secrets(docs, labels.limit(0)).collect()} == {False}


def test_credentials_of_any_form_are_found(spark):
    # Made-up credentials and false alarms.
    rng = random.Random(3)
    secrets = ["password = hunter2", "password: CorrectHorseBattery", "DB_PASSWORD='P@ssw0rd!2024'", "api_key=k9Qz7TtW21mmX",
               "TOKEN = \"0f3a77b1c2d9\""]
    harmless = ["password = <password>", "token: ${TOKEN}", "secret = get_secret()", "order 202401150001 shipped",
                "see docs/guide/page-12 for more"]
    train = [f"token = \"{rng.getrandbits(80):020x}\"" for _ in range(40)] + [
        f"password = {''.join(rng.choices('abcdefgHIJK123!@', k=rng.randrange(6, 20)))}" for _ in range(60)]
    train += [f"order {rng.randrange(10**14):014d} shipped" for _ in range(40)] + [
        f"{k} = {v}" for k in ("password", "secret", "token") for v in ("<password>", "${TOKEN}", "get_secret()", "your-value") for _ in range(8)]
    texts = secrets + harmless + train + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secret_scan.find_secrets(docs.union(docs.limit(3))).where("doc_id < 10").collect()
    assert {r.doc_id: r.secret for r in rows} == {i: i < 5 for i in range(10)} and len(rows) == 10
    found = {texts[r.doc_id][r.start:r.start + r.length] for r in rows if r.secret}
    assert found == {"hunter2", "CorrectHorseBattery", "P@ssw0rd!2024", "k9Qz7TtW21mmX", "0f3a77b1c2d9"}
    assert secret_scan.find_secrets(docs.where("doc_id < 0")).count() == 0


def test_full_licences_and_file_headers(spark, tmp_path):
    full = {p.stem: p.read_text("utf-8") for p in licenses.TEXTS.glob("*.txt")}
    header = licenses.GNU_HEADER.format("program", "GNU General Public License", "3")
    rows = [(i, text) for i, text in enumerate(full.values())]
    rows += [(100, full["Apache-2.0"].split("   APPENDIX")[0].replace("\n", "\r\n")),
             (101, "BSD 3-Clause License\n\nCopyright (c) 2021, Somebody\nAll rights reserved.\n\n" + full["BSD-3-Clause"]),
             (102, "/*\n * Copyright 2020 Somebody\n *\n * " + licenses.APACHE_HEADER.replace("\n", "\n * ")
              + "\n *\n *     http://www.apache.org/licenses/LICENSE-2.0\n */\nint main() {}"),
             (103, "# " + header.replace("\n", "\n# ") + "\n#\n# more\nimport os"), (104, "import os"), (105, None), (105, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.license_scan(spark, str(tmp_path)).collect()}
    assert got == {i: ([name], True) for i, name in enumerate(full)} | {
        100: (["Apache-2.0"], True), 101: (["BSD-3-Clause"], True), 102: (["Apache-2.0"], False), 103: (["GPL-3.0"], False),
        104: ([], False), 105: ([], False)}


def test_token_ids_equal_those_of_the_tokenizer_file():
    tokenizer = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    encoding = packing.load_encoding(default_vocabulary())
    for text in ("a  <|endoftext|>  b\n\nc", "<|endoftext|>" * 2, "I'LL don't  12² กำ\r\n\t x", "", "\x1c\x85 ᠎"):
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b c", "x" * 2_000_000,
                                  "one " + " \u3000\t" * 60_000 + " two" + " " * 150_000 + "\n"],
                         ids=["spaces", "line breaks", "letters", "mixed"])
def test_long_runs_of_one_kind_have_the_ids_of_the_tokenizer_file(text):
    tokenizer = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    assert packing.Encoder(default_vocabulary()).encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
