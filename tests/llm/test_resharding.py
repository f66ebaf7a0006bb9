"""Resharding: the flow against all pairings, and the rewritten table."""

import itertools

import numpy as np

from shelfcast.llm.resharding import even_capacities, least_moves, reshard, takeovers


def bytes_moved(flow, pairing):
    """Bytes that leave their file if old shard ``i`` becomes new shard ``pairing[i]``."""
    return flow.sum() - sum(flow[i, j] for i, j in enumerate(pairing) if j is not None)


def fewest_moved(sizes, capacities):
    """The least over all ways to pair old and new shards."""
    free = [*range(len(capacities)), *[None] * len(sizes)]
    kept = (
        sum(min(size, capacities[j]) for size, j in zip(sizes, pairing) if j is not None)
        for pairing in set(itertools.permutations(free, len(sizes)))
    )
    return sizes.sum() - max(kept)


def test_flow_moves_the_fewest_bytes():
    rng = np.random.default_rng(4)
    for _ in range(60):
        sizes = rng.integers(0, 9, rng.integers(1, 5))
        shards = int(rng.integers(1, 4))
        capacities = even_capacities(int(sizes.sum()), shards) + rng.integers(0, 4, shards)
        flow = least_moves(sizes, capacities)
        assert (flow.sum(axis=1) == sizes).all() and (flow.sum(axis=0) <= capacities).all()
        pairing = [None if j < 0 else j for j in takeovers(sizes, capacities)]
        assert bytes_moved(flow, pairing) == fewest_moved(sizes, capacities)


def test_large_files_stay_and_small_ones_move():
    sizes = np.array([1, 100] * 8)
    capacities = even_capacities(808, 8)
    flow = least_moves(sizes, capacities)
    assert bytes_moved(flow, [None if j < 0 else j for j in takeovers(sizes, capacities)]) == 8


def test_columns_may_have_any_name(spark, tmp_path):
    names = ["block", "file_path", "row_index", "_id", "_text", "row", "stays", "_metadata"]
    source = str(tmp_path / "names")
    df = spark.range(50).selectExpr("id AS doc_id", "repeat('a', id) AS text", *(f"id AS {n}" for n in names))
    df.repartition(3).write.parquet(source)
    found = reshard(spark, source, str(tmp_path / "to"), 2)
    assert found.columns == [*df.columns, "shard", "slot"]
    assert found.count() == 50
    assert all(r[n] == r["doc_id"] for r in found.collect() for n in names)


def test_table_is_spread_evenly_and_whole(spark, tmp_path):
    texts = [None, "", "é" * 900, *("text " * (n % 60) for n in range(700))]
    rows = [(n, t, "old") for n, t in enumerate(texts)] + [(None, "no id", "old"), (5, "twice", "old")]
    source = str(tmp_path / "table")
    spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5).write.parquet(source)
    for shards in (3, 8):
        found = reshard(spark, source, str(tmp_path / f"to{shards}"), shards).collect()
        assert sorted(((r["doc_id"], r["text"]) for r in found), key=str) == sorted(
            ((i, t) for i, t, _ in rows), key=str
        )
        sizes = [0] * shards
        slots = [[] for _ in range(shards)]
        for r in found:
            sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
            slots[r["shard"]].append(r["slot"])
        assert max(sizes) - min(sizes) < 60
        assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_files_that_fit_stay_where_they_are(spark, tmp_path):
    source, folder = str(tmp_path / "even"), tmp_path / "moved"
    df = spark.range(40).selectExpr("id AS doc_id", "'same' AS text")
    df.repartitionByRange(2, "doc_id").write.parquet(source)
    before = spark.read.parquet(source).groupBy("_metadata.file_name").count().collect()
    found = reshard(spark, source, str(folder), 2)
    if {r["count"] for r in before} == {20}:
        assert not list(folder.glob("shard=*"))
    assert found.count() == 40
    empty = str(tmp_path / "empty")
    df.limit(0).write.parquet(empty)
    assert reshard(spark, empty, str(tmp_path / "none"), 2).count() == 0
