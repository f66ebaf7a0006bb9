"""Sequential replay of training runs against a moving champion.

Per model key, runs are gated in time order, and a promoted run becomes the
champion the next runs must beat: a fold with a one-number state. One key
may hold a large share of all runs, so no task may hold a whole key:

1. Runs carry their key's starting champion, are range-partitioned on
   (model_key, trained_at, run_id) and sorted, and the layout is
   checkpointed. Each partition is a contiguous, size-bounded slice of the
   global order, so a busy key spans several partitions (*segments*).
2. A run can only be promoted if its MAE is below that of every earlier run
   of its key and of the starting champion. A running minimum finds those
   *contenders*: within a segment by a window, across segments from one
   minimum per key and segment. Most runs are none and are never folded.
3. The contenders are laid out in segments of their own. Only the first and
   the last key of a partition can continue in another partition. For those,
   the segment is summarised as a function of the champion it starts with: the
   champion it ends with for each contender that could be promoted first. One
   pass from the right computes every chain's end (see ``_chain_ends``), so a
   summary costs O(n log n).
4. A key's summaries are folded in segment order, giving the champion each
   later segment starts with. There is at most one such start per
   partition, so the starts are broadcast, a size bounded by the partition
   count and independent of the data. Every partition is then replayed in one
   pass.
5. Champions only get better, so the champion that any run met is the least
   MAE promoted before it: the same running minimum again.

Python runs only in the folds over contenders (``mapInPandas``), over rows
already laid out by Spark; no step shuffles a key into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.promotion import MIN_IMPROVEMENT_PCT
from shelfcast.session import ship_package
from shelfcast.sources import storage

ORDER = ["trained_at", "run_id"]

_STATE_FIELDS = "mae double, run_id bigint, trained_at double, model_path string"
_SUMMARY_SCHEMA = (
    "model_key string, segment int, pos int, entry_mae double, "
    + _STATE_FIELDS + ", from_chain boolean, start_mae double, start_trained_at double, "
    "start_path string"
)
_START_SCHEMA = "model_key string, segment int, has_start boolean, " + ", ".join(
    f"s_{f}" for f in _STATE_FIELDS.split(", ")
)
_DECISION_SCHEMA = (
    "run_id bigint, model_key string, promoted boolean, champion_mae double, segment int, "
    "is_last boolean, end_mae double, end_run_id bigint, end_trained_at double, end_path string"
)


def _none(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _promotes(challenger: float, champion, threshold: float) -> bool:
    if champion is None:
        return True
    gain = 100 * (1 - challenger / champion) if champion else 0.0
    return gain >= threshold


class _Champion:
    """The current champion: its MAE, run, time and model path.

    ``from_chain`` tells whether the path came from a run replayed here
    (false while it is still the path of the champion the replay started
    from, which a segment summary does not know yet).
    """

    __slots__ = ("mae", "run_id", "trained_at", "path", "from_chain")

    def __init__(self, mae, run_id, trained_at, path, from_chain):
        self.mae, self.run_id, self.trained_at = mae, run_id, trained_at
        self.path, self.from_chain = path, from_chain


def _promote(current: _Champion | None, mae, run_id, trained_at, path) -> _Champion:
    """The champion after promoting a run; a run without a model keeps the path."""
    if path is None and current is not None:
        return _Champion(mae, run_id, trained_at, current.path, current.from_chain)
    return _Champion(mae, run_id, trained_at, path, path is not None)


def _fold(rows, start, threshold):
    """Replay ``rows`` (sorted tuples) from ``start``; returns decisions and end."""
    state = start
    decisions = []
    for run_id, mae, trained_at, path in rows:
        champ = None if state is None else state.mae
        promoted = _promotes(mae, champ, threshold)
        decisions.append((run_id, promoted, champ))
        if promoted:
            state = _promote(state, mae, run_id, trained_at, path)
    return decisions, state


def _initial(first: dict):
    mae = _none(first["start_mae"])
    if mae is None:
        return None
    return _Champion(mae, None, _none(first["start_trained_at"]), _none(first["start_path"]),
                     False)


def _groups(batches: Iterator[pd.DataFrame]):
    """Consecutive (key, segment) groups of a sorted partition.

    Yields the key, the group's runs as (run_id, mae, trained_at, path)
    tuples in order, and the group's first row as a dict.
    """
    current, rows, first = None, [], None
    for pdf in batches:
        names = list(pdf.columns)
        for values in zip(*(pdf[c].tolist() for c in names)):
            rec = dict(zip(names, values))
            group = (rec["model_key"], rec["segment"])
            if group != current:
                if rows:
                    yield current[0], rows, first
                current, rows, first = group, [], rec
            rows.append((int(rec["run_id"]), float(rec["mae"]), float(rec["trained_at"]),
                         _none(rec["model_path"])))
    if rows:
        yield current[0], rows, first


def _chain_ends(rows, threshold: float) -> list[_Champion]:
    """For each run, the champion a segment ends with if that run is promoted.

    After run i is promoted, the next promotion is the first later run that
    beats it; since a smaller MAE passes whenever a larger one does, that
    run is among the running minima of the MAEs after i, which a stack
    (filled from the right) holds in order, so a binary search finds it.
    One pass from the right, O(n log n), gives every chain's end.
    """
    n = len(rows)
    ends: list[_Champion | None] = [None] * n
    stack: list[int] = []  # indices; MAEs increase towards the top (end of list)
    for i in range(n - 1, -1, -1):
        run_id, mae, trained_at, path = rows[i]
        lo, hi = 0, len(stack)  # find the topmost stack entry that beats run i
        while lo < hi:
            mid = (lo + hi) // 2
            if _promotes(rows[stack[mid]][1], mae, threshold):
                lo = mid + 1
            else:
                hi = mid
        nxt = stack[lo - 1] if lo > 0 else None
        if nxt is None:
            ends[i] = _Champion(mae, run_id, trained_at, path, path is not None)
        else:
            later = ends[nxt]
            kept_path = later.path if later.from_chain else path
            ends[i] = _Champion(later.mae, later.run_id, later.trained_at, kept_path,
                                kept_path is not None)
        while stack and rows[stack[-1]][1] >= mae:
            stack.pop()
        stack.append(i)
    return ends


def _summaries(threshold: float):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for key, rows, first in _edge_groups(_groups(batches)):
            ends = _chain_ends(rows, threshold)
            best = math.inf
            for i, (_, mae, _, _) in enumerate(rows):
                if mae < best:  # a running minimum: a possible first promotion
                    best = mae
                    end = ends[i]
                    out.append((key, int(first["segment"]), i, mae, end.mae, end.run_id,
                                end.trained_at, end.path, end.from_chain,
                                _none(first["start_mae"]), _none(first["start_trained_at"]),
                                _none(first["start_path"])))
        yield pd.DataFrame(out, columns=[f.split(" ")[0] for f in _SUMMARY_SCHEMA.split(", ")])
    return summarise


def _edge_groups(groups):
    """The first and the last group of a partition (once if they are the same)."""
    first = last = None
    for g in groups:
        if first is None:
            first = g
        last = g
    if first is not None:
        yield first
        if last is not first:
            yield last


def _stitch(threshold: float):
    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["segment", "pos"], kind="mergesort")
        head = pdf.iloc[0]
        state = _initial(head)
        out = []
        segments = sorted(set(pdf["segment"].tolist()))
        for n, segment in enumerate(segments):
            if n > 0:
                out.append((head["model_key"], int(segment), state is not None,
                            *(_as_tuple(state))))
            champ = None if state is None else state.mae
            for r in pdf[pdf["segment"] == segment].itertuples(index=False):
                if _promotes(r.entry_mae, champ, threshold):
                    path = _none(r.model_path)
                    if not bool(r.from_chain):
                        path = None if state is None else state.path
                    state = _Champion(r.mae, int(r.run_id), r.trained_at, path, True)
                    break
        result = pd.DataFrame(out, columns=[f.split(" ")[0] for f in _START_SCHEMA.split(", ")])
        result["s_run_id"] = result["s_run_id"].astype("Int64")
        return result
    return stitch


def _as_tuple(state):
    if state is None:
        return (None, None, None, None)
    return (state.mae, state.run_id, state.trained_at, state.path)


def _replayer(threshold: float):
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for key, rows, first in _groups(batches):
            if _none(first.get("has_start")) is not None:
                start = None
                if bool(first["has_start"]):
                    run_id = _none(first["s_run_id"])
                    start = _Champion(first["s_mae"], None if run_id is None else int(run_id),
                                      first["s_trained_at"], _none(first["s_model_path"]), True)
            else:
                start = _initial(first)
            decisions, end = _fold(rows, start, threshold)
            end_state = _as_tuple(end)
            for i, (run_id, promoted, champ) in enumerate(decisions):
                last = i == len(decisions) - 1
                tail = end_state if last else (None,) * 4
                out.append((run_id, key, promoted, champ, int(first["segment"]), last, *tail))
        result = pd.DataFrame(out, columns=[f.split(" ")[0] for f in _DECISION_SCHEMA.split(", ")])
        result["end_run_id"] = result["end_run_id"].astype("Int64")
        yield result
    return replay


def segment_runs(runs: DataFrame, champions: DataFrame) -> DataFrame:
    """Runs with their key's starting champion, laid out in sorted segments."""
    start = champions.select(
        "model_key",
        F.col("mae").alias("start_mae"),
        F.col("trained_at").alias("start_trained_at"),
        F.col("model_path").alias("start_path"),
    )
    slim = runs.select("model_key", "run_id", "mae", "trained_at", "model_path")
    return _laid_out(slim.join(start, "model_key", "left"))


def with_lowest_before(segmented: DataFrame, mae: Column) -> DataFrame:
    """Add ``lowest``: the least ``mae`` of the key's earlier runs and its starting champion.

    NULL where there is neither. A segment's window holds a size-bounded slice
    of a key; what came before it is one minimum per earlier segment.
    """
    least = segmented.groupBy("model_key", "segment").agg(F.min(mae).alias("least"))
    earlier = Window.partitionBy("model_key").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = least.select("model_key", "segment", F.min("least").over(earlier).alias("before"))
    within = Window.partitionBy("model_key", "segment").orderBy(*ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = segmented.join(before, ["model_key", "segment"])
    lowest = F.least(F.min(mae).over(within), "before", "start_mae")  # skips NULLs
    return joined.withColumn("lowest", lowest).drop("before")


def contenders(segmented: DataFrame) -> DataFrame:
    """The runs that beat every earlier run of their key: no other can be promoted."""
    lowest = with_lowest_before(segmented, F.col("mae"))
    return lowest.where("lowest IS NULL OR mae < lowest").drop("lowest", "segment")


def _laid_out(runs: DataFrame) -> DataFrame:
    """Sorted segments: contiguous slices of the order by key and time."""
    ordered = runs.repartitionByRange("model_key", *ORDER).sortWithinPartitions("model_key", *ORDER)
    return storage.checkpointed(ordered.withColumn("segment", F.spark_partition_id()))


def _fold_contenders(segmented: DataFrame, threshold: float) -> DataFrame:
    ship_package(segmented.sparkSession)
    segmented = _laid_out(contenders(segmented))
    summaries = segmented.mapInPandas(_summaries(threshold), _SUMMARY_SCHEMA)
    starts = summaries.groupBy("model_key").applyInPandas(_stitch(threshold), _START_SCHEMA)
    # At most one later-segment start per partition: bounded by the layout.
    with_starts = segmented.join(F.broadcast(starts), ["model_key", "segment"], "left")
    ordered = with_starts.sortWithinPartitions("model_key", *ORDER)
    return ordered.mapInPandas(_replayer(threshold), _DECISION_SCHEMA)


def replay_contenders(runs: DataFrame, champions: DataFrame,
                      threshold: float = MIN_IMPROVEMENT_PCT) -> DataFrame:
    """Decisions on the runs that could be promoted, in a time-ordered replay.

    Columns: run_id, model_key, promoted, champion_mae (the champion compared
    against, NULL if none), and on the last contender of each segment the
    champion it ends with (end_*).
    """
    return _fold_contenders(segment_runs(runs, champions), threshold)


def replay_promotions(runs: DataFrame, champions: DataFrame,
                      threshold: float = MIN_IMPROVEMENT_PCT) -> DataFrame:
    """(run_id, model_key, promoted, champion_mae) of every run in a time-ordered replay."""
    segmented = segment_runs(runs, champions)
    folded = _fold_contenders(segmented, threshold).where("promoted").select("run_id", "promoted")
    judged = storage.checkpointed(segmented.join(folded, "run_id", "left"))
    met = with_lowest_before(judged, F.when(F.col("promoted"), F.col("mae")))
    return met.select(
        "run_id", "model_key", F.coalesce("promoted", F.lit(False)).alias("promoted"),
        F.col("lowest").alias("champion_mae"),
    )


def final_champions(replayed: DataFrame, champions: DataFrame) -> DataFrame:
    """Champion of every key after ``replay_contenders``, with the promoting run id.

    Keys whose starting champion stands, or that had no runs, keep it with
    a NULL ``champion_run_id``.
    """
    last = (
        replayed.where("is_last")
        .groupBy("model_key")
        .agg(F.max_by(F.struct("end_mae", "end_run_id", "end_trained_at", "end_path"),
                      "segment").alias("s"))
        .select(
            "model_key",
            F.col("s.end_mae").alias("mae"),
            F.col("s.end_trained_at").alias("trained_at"),
            F.col("s.end_path").alias("model_path"),
            F.col("s.end_run_id").alias("champion_run_id"),
        )
    )
    start = champions.select(
        "model_key", "mae", "trained_at", "model_path",
        F.lit(None).cast("bigint").alias("champion_run_id"),
    )
    changed = last.where(F.col("champion_run_id").isNotNull())
    kept = start.join(changed.select("model_key"), "model_key", "left_anti")
    return changed.unionByName(kept)
