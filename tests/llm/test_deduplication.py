"""Exact, near and passage deduplication against brute force on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from writerscope.llm import exact_dedup, line_dedup, simhash, substring_dedup
from writerscope.llm.components import connected_components

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "Ne", "É") for b in ("m", "nd", "sto", "la", "x", "ü")]


def make_texts(seed, n=60):
    """Random texts with copies, shared passages, repetition, and empty, NULL and one-word texts."""
    rng = random.Random(seed)
    sentence = lambda k: " ".join(rng.choice(WORDS) for _ in range(k))
    shared = [sentence(14) for _ in range(4)]
    texts = [None, "", "   ", "one", "One", "a" * 130, "ab" * 70]
    while len(texts) < n:
        parts = [sentence(rng.randrange(1, 30)) for _ in range(rng.randrange(1, 4))]
        if rng.random() < 0.5:
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(shared))
        texts.append(rng.choice(("\n", " ")).join(parts))
        if rng.random() < 0.3:
            texts.append(texts[rng.randrange(len(texts))])
    rng.shuffle(texts)
    return texts


def frame(spark, texts):
    """Documents whose extra columns carry names that the operators use themselves."""
    rows = [(i * 3 + 1, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string, part int").repartition(5)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_exact_duplicates(spark, keep, best):
    texts = make_texts(1) + ["crowded"] * 300
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(ascii_lower(t), []).append(i * 3 + 1)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, texts), keep).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best(ids), len(ids), i == best(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_tables(spark):
    empty = frame(spark, ["x"]).where("doc_id < 0")
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert line_dedup.repeated_lines(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_components_of_a_chain_a_star_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (500, 500), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark):
    texts = make_texts(2, 90)
    long = " ".join(random.Random(5).choice(WORDS) for _ in range(400))
    texts += [long + " tail" * i for i in range(6)]
    bits = [_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 3:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i * 3 + 1: (f"{b:016x}", c * 3 + 1) for i, (b, c) in enumerate(zip(bits, component))}
    kept = simhash.one_per_group(frame(spark, texts))
    assert kept.count() == len(set(component)) and kept.columns == ["doc_id", "text", "bits", "part"]


def test_crowded_cells_keep_their_components():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**63, 3)
    bits = np.unique(np.concatenate([c ^ (1 << rng.integers(0, 63, 40)) for c in centres]))
    a, b = simhash._spanning_links(bits)
    assert len(a) == len(bits) - 3


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_passages(spark, seed):
    texts = make_texts(seed, 80)
    first, expected = {}, {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        covered = set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                covered.update(range(p, p + 50))
        kept = bytes(x for p, x in enumerate(data) if p not in covered)
        expected[i * 3 + 1] = (len(data), kept, sum(p - 1 not in covered for p in covered))
    got = substring_dedup.remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in got} == expected


def test_repeated_passages_with_repeated_rows_and_ids(spark):
    """Rows come twice, and several texts share an id: they take nothing from each other, only from smaller ids."""
    rng = random.Random(5)
    rows = [(i // 3, t) for i, t in enumerate(make_texts(5, 90))]
    rows += rng.sample(rows, 30)
    first, expected = {}, []
    for i, t in rows:
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(i, first.get(data[p:p + 50], i))
    for i, t in rows:
        data = (t or "").encode()
        covered = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < i for q in range(p, p + 50)}
        expected.append((i, len(data), bytes(x for p, x in enumerate(data) if p not in covered)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS found").repartition(4)
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in substring_dedup.remove_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_lines_repeat_exactly_or_nearly(spark):
    line = "the quick brown fox jumps over the lazy dog while nobody in the village is watching it"
    texts = [f"{line}\nunique opening of the first text", f"something new here\n\n{line.upper()}  ",
             line.replace("lazy", "hazy"), "short\nshort", None, "", "an entirely different sentence about rivers and boats"]
    docs = frame(spark, texts).selectExpr("*", "length(text) AS n_chars")
    got = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(4, 2), (7, 0), (10, 1)}
    cut = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert (cut[4].text, cut[7].text, cut[10].text, cut[13].text) == ("something new here\n", "", "short", None)
    assert cut[7].n_chars == 0 and cut[1].text == texts[0]


@pytest.mark.parametrize("size", [40, 55, 70, 79, 80, 104, 105])
def test_short_lines_with_one_other_character_repeat(spark, size):
    line = ("a grey heron stood by the old mill pond until the evening bells rang "
            "and every boat came home again")[:size].ljust(size, "s")
    texts = [line, line[:size // 2] + "#" + line[size // 2 + 1:], "a grey cat slept on the warm roof until the rain came"]
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()} == {(4, 0)}


def test_bands_find_similar_lines():
    rng = random.Random(6)
    found = 0
    for _ in range(400):
        line = "".join(rng.choice("abcdefghijklmnopqrst ") for _ in range(60))
        keys = line_dedup.band_keys([line, line[:30] + "#" + line[31:]])
        found += bool((keys[0] == keys[1]).any())
    assert found >= 390


@pytest.mark.parametrize("size", [90, 100, 105, 150, 400])
def test_lines_of_any_length_with_two_other_characters_repeat(spark, size):
    letters = random.Random(size).choices("abcdefghijklmnopqrst é", k=size)
    line = "x" + "".join(letters).replace(" ", "y")[1:]
    texts = [line, line[:30] + "#" + line[31:60] + "#" + line[61:], "-" * size, "-" * (size + 50)]
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()} == {(4, 0), (10, 0)}


def test_bands_find_nearly_all_pairs_that_are_just_similar():
    rng = random.Random(8)
    found = pairs = 0
    while pairs < 1000:
        line = rng.choices("abcdefghijklmnopqrstuvwxyz ", k=rng.randrange(40, 400))
        other = list(line)
        for i in rng.sample(range(len(line)), max(1, len(line) // 36)):
            other[i] = "#"
        a, b = "".join(line), "".join(other)
        if line_dedup.similar_links(np.array([1, 2]), [a, b]):
            pairs += 1
            keys = line_dedup.band_keys([a, b])
            found += bool((keys[0] == keys[1]).any())
    assert found >= 0.95 * pairs


def test_links_reach_the_same_lines_as_all_pairs():
    rng = random.Random(9)
    lines = ["".join(rng.choices("ab cd", k=rng.randrange(8, 40))) for _ in range(60)]
    for _ in range(120):
        line = list(rng.choice(lines))
        line[rng.randrange(len(line))] = rng.choice("abcdxyz")
        lines.append("".join(line) + rng.choice(["", "", "ab"]))
    sets = [{x[i:i + 4] for i in range(len(x) - 3)} for x in lines]
    part = list(range(len(lines)))
    parts = [part[:], part[:]]
    pairs = [(i, j) for i in part for j in range(i) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    for names, links in zip(parts, (pairs, line_dedup.similar_links(np.arange(len(lines)), lines))):
        for i, j in links:
            old, new = max(names[i], names[j]), min(names[i], names[j])
            names[:] = [new if n == old else n for n in names]
    assert parts[0] == parts[1] and 10 < len(set(parts[0])) < len(lines)


def test_repeated_rows_and_ids_keep_their_lines(spark):
    rows = [(1, "the first line of a text\nand its second line"), (1, "the first line of a text\nand its second line"),
            (1, "quite another text"), (2, "something else\nand its second line"), (None, "no id at all"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "7 AS repeated", "8 AS _lines")
    got = sorted(((r.doc_id or 0, r.text or "") for r in line_dedup.without_repeated_lines(docs).collect()))
    assert got == sorted((i or 0, (t or "").replace("else\nand its second line", "else")) for i, t in rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    # A template with other numbers, a chain in which only neighbours are similar, and lines that are similar to none.
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    lines = [f"your parcel number {i:04d} has left the depot and will arrive tomorrow" for i in range(0, 9000, 60)]
    chain = [rng.choice(letters) for _ in range(80)]
    for i in range(35):
        chain[i] = "#"
        lines.append("".join(chain))
    lines += ["".join(rng.choice(letters) for _ in range(70)) for _ in range(15)]
    contents = spark.createDataFrame([(line_dedup.line_hash(x), x) for x in lines], "hash long, content string")
    dealt = []
    block_links = line_dedup._block_links
    monkeypatch.setattr(line_dedup, "_block_links", lambda members, texts: dealt.append(members) or block_links(members, texts))

    def parts(blocks):
        groups = contents.selectExpr("1L AS name", "hash", f"{blocks}L AS blocks", "hash % 50 = 0 AS pivot")
        rows = line_dedup._similar_lines(groups, contents).distinct().collect()
        return sorted((r.node, r.component) for r in rows)

    whole = parts(1)
    assert len(whole) == 185 and len({c for _, c in whole}) == 2
    assert parts(8) == whole and len(dealt) == 3
    assert all(members.groupBy("name", "block").count().where("count > 70").isEmpty() for members in dealt[1:])
