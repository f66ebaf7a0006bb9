"""Removal of repeated passages; all texts are made up for the test."""

import random

from shelfcast.llm.line_dedup import remove_repeated_chunks


def made_documents():
    rng = random.Random(8)

    def fresh(n):
        return [f"line {rng.random()}" for _ in range(n)]

    passages = [fresh(12), fresh(2), fresh(3)[:1] + ["", " "] + fresh(2)]
    texts = [None, "", "\n\n\n", "one", "x\ny", "same\n" * 9, "x\nz\ny"]
    for i in range(30):
        passage = passages[i % 3]
        texts.append("\n".join(fresh(rng.randint(0, 9)) + passage + fresh(rng.randint(1, 9))))
    texts += [texts[7], texts[7], "\n".join(fresh(4000))]
    return texts


def filled(text):
    return [line for line in (text or "").split("\n") if line.strip()]


def removed_runs(before, after):
    """Runs of lines that went; made for texts whose lines all differ."""
    left, runs = set(filled(after)), [[]]
    for line in filled(before):
        if line in left:
            runs.append([])
        else:
            runs[-1].append(line)
    return [run for run in runs if run]


def deduplicated(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = remove_repeated_chunks(df).orderBy("doc_id").collect()
    return [(r["text"], r["n_removed_lines"]) for r in rows]


def test_each_passage_goes_whole_but_for_its_first_copy(spark):
    texts = made_documents()
    found = deduplicated(spark, texts)
    lengths = (12, 2, 5)
    assert [n for _, n in found[7:37]] == [0, 0, 0] + [lengths[i % 3] for i in range(3, 30)]
    for at in (*range(5), 6, 7, 8, 9, 39):
        assert found[at] == (texts[at], 0)
    assert found[37] == found[38] == ("", len(texts[7].split("\n")))
    for (left, _), text in zip(found, texts):
        assert set(filled(left)) <= set(filled(text))


def test_overlapping_passages_all_stay_somewhere(spark):
    assert deduplicated(spark, ["X\nA", "X\nA\nB", "A\nB"]) == [("X\nA", 0), ("X\nA\nB", 0), ("", 2)]


def test_what_goes_still_stands_in_pieces_of_two_lines_or_more(spark):
    rng = random.Random(3)
    # Slices of a few long texts overlap each other in every possible way.
    sources = [[f"{s}-{n}" for n in range(14)] for s in range(4)]
    texts = []
    for i in range(400):
        parts = []
        for source in rng.sample(sources, rng.randint(1, 3)):
            start = rng.randint(0, 12)
            parts += source[start : start + rng.randint(1, 9)] + [f"own {i} {source[0]}"] * rng.randint(0, 1)
        texts.append("\n".join(parts))
    found = [left for left, _ in deduplicated(spark, texts)]
    pieces = {
        tuple(lines[a:b])
        for lines in map(filled, found)
        for a in range(len(lines))
        for b in range(a + 2, len(lines) + 1)
    }

    def splits(run):
        """Whether the run is made of pieces that stand somewhere."""
        reached = {0}
        for end in range(2, len(run) + 1):
            if any(tuple(run[start:end]) in pieces for start in reached):
                reached.add(end)
        return len(run) in reached

    runs = [run for before, after in zip(texts, found) for run in removed_runs(before, after)]
    assert len(runs) > 200 and all(splits(run) for run in runs)


def test_repeats_inside_a_text(spark):
    text = "\n".join(["same"] * 9)
    (first, _), (second, _) = deduplicated(spark, [text, text])
    assert filled(first)[:2] == ["same", "same"] and len(filled(second)) <= 1


def test_columns_may_have_any_name(spark):
    names = ["_id", "_hash", "_removed", "_text", "row", "block", "at", "start", "file_path", "row_index"]
    df = spark.createDataFrame([(i, "a\nb\nc") for i in range(3)], "doc_id long, text string")
    df = df.select("*", *(df["doc_id"].alias(n) for n in names))
    found = remove_repeated_chunks(df)
    assert found.columns == [*df.columns, "n_removed_lines"]
    rows = found.collect()
    assert sorted(r["n_removed_lines"] for r in rows) == [0, 3, 3]
    assert all(r[n] == r["doc_id"] for r in rows for n in names)


def test_rows_with_shared_or_missing_ids(spark):
    text = "\n".join(f"row {n}" for n in range(20))
    rows = [(1, text), (1, text), (None, text + "\nend"), (1, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeated_chunks(df).collect()
    assert sorted(r["text"] for r in found if r["doc_id"] == 1) == ["", "", "other"]
    assert len(found) == 4
    assert remove_repeated_chunks(df.limit(0)).count() == 0
