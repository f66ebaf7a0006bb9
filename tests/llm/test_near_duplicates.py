"""Near-duplicate groups against all pairs, on texts made up for the test."""

import random

import numpy as np

from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import (
    BANDS,
    Shingler,
    drawn_edges,
    finer_members,
    near_duplicate_groups,
)


def shingle_set(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lowered.replace("\n", " ").replace("\t", " ").split(" ") if w]
    width = min(5, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{n}é" for n in range(400)]
    texts = [None, "", " \n", "One", "one", "a b c", "A b\tc", "a b c d", "x" * 100_000]
    for size in (8, 30, 90, 200):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            texts.append(" ".join(base))
            for _ in range(14):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 22))):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    sets = [shingle_set(t) for t in texts]
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    label = smallest_reachable(range(len(texts)), links)
    assert len(links) > 100
    for row in near_duplicate_groups(df, percent=85).collect():
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"]) == (len(sets[i]), label[i])
        assert row["kept"] == (label[i] == i)


def test_copies_that_only_resemble_their_original(spark):
    rng = random.Random(4)
    original = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = []
    for n in range(3000):
        copy = list(original)
        for at in rng.sample(range(5, 295), 4):
            copy[at] = f"c{n}x{at}"
        texts.append(" ".join(copy))
    texts.insert(1500, " ".join(original))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicate_groups(df, percent=85).collect()
    assert len(found) == 3001 and {r["component_id"] for r in found} == {0}


def test_rows_without_or_with_shared_ids(spark):
    rows = [(None, "same words here"), (4, "same words here"), (None, "other"), (4, "more"), (4, "more")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in near_duplicate_groups(df).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 1, 4, False), (4, 1, 4, True), (None, 1, None, True), (4, 1, 4, True), (4, 1, 4, True)],
        key=str,
    )
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 230)]
    links += [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)] + [(None, 1)]
    df = spark.createDataFrame(links, "a long, b long")
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = smallest_reachable({n for link in real for n in link}, real)
    assert {r["node"]: r["component"] for r in connected_components(df).collect()} == want


def test_long_texts_are_hashed_in_pieces_alike(monkeypatch):
    text = (" ".join(str(n * n) for n in range(3000)) + "  \n").encode()
    whole = Shingler().shingles(text)
    monkeypatch.setattr("shelfcast.llm.near_duplicates._PIECE", 100)
    assert np.array_equal(whole, Shingler().shingles(text))


def test_finer_buckets_leave_out_documents_that_are_joined_already(spark):
    joined = [(i, bucket, 1) for i in range(1, 41) for bucket in range(100, 130)]
    members = spark.createDataFrame(joined + [(50, 100, 50)], "id long, bucket long, component long")
    edges = drawn_edges(members).collect()
    assert edges and all(row["b"] == 50 for row in edges)


def test_finer_buckets_are_made_only_where_components_meet(spark):
    def buckets(own, **shared):
        return [shared.get(f"b{band}", 1000 * own + band) for band in range(BANDS)]

    rows = [
        (1, 1, buckets(1, b3=-3, b4=-4, b10=-10, b11=-11)),
        (2, 2, buckets(2, b3=-3, b4=-4)),
        (3, 1, buckets(3, b10=-10, b11=-11)),  # meets only its own component
    ]
    banded = spark.createDataFrame(rows, "id long, component long, buckets array<long>")
    found = finer_members(banded).collect()
    assert sorted(row["id"] for row in found) == [1, 2]
    assert len({row["bucket"] for row in found}) == 1
