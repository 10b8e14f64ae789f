"""Validate a log of conditional writes in parallel, with the same result as serial execution.

A request, identified by its sequence number ``seq``, *writes* tokens to cells and *checks* whether
tokens are held by any cell. It is applied only if all its checks pass. This can express uniqueness
(no other cell holds this name), existence (this row's id is held) and restricted deletes (no row
holds a reference to this one).

A check depends on earlier requests only if they contend for its token, so most checks can be
resolved with two sorted passes:

1. Per cell, compute the earliest and latest point at which each write can be overwritten.
2. Per token, determine whether it is definitely held or definitely free at each check.

The passes repeat as long as a token or cell is hot and each iteration halves the pending checks.
What remains are dependency chains, where each outcome depends on earlier ones.

3. A request that depends on exactly one other is a *dependent*: it has the same outcome, or the
   opposite. Pointer jumping resolves all dependents to their root in parallel, at any depth.
4. Requests with several dependencies are grouped into connected components. Spark partitions and
   sorts these, and each is replayed sequentially as a stream, excluding the dependents.

If the pending events are few enough for a single task, they are replayed directly.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match
from tidemill.operators.aggregates import count_by_key
from tidemill.operators.components import connected_components
from tidemill.operators.frames import route, union_all
from tidemill.operators.joins import (
    lookup,
    lookup_by_key,
    lookup_size_aware,
    split_by_match,
)
from tidemill.operators.ordering import aggregate_preceding
from tidemill.operators.pointer_jumping import jump_to_roots
from tidemill.workspace import materialize

# Sentinel ``seq`` for the cells' initial state, before the first request.
STORED_SEQ = -(2**63)
# A token, cell or chain with more pending writes and checks than this is too large for one task.
# Below this threshold, a sequential replay is faster than a single pass of pointer jumping.
HOT_KEY_THRESHOLD = 50_000

_MAX_SEQ = 2**63 - 1
_VERDICTS_PER_BATCH = 10_000
# Dependents are only detected for checks whose token has at most this many unresolved writes.
_MAX_COMPETING_WRITES = 64
_CHECKING, _ENDING, _WRITING = range(3)
_CHECK_COLUMNS = ("seq", "rank", "token", "held", "cell", "reason", "passed")


def refused_requests(
    writes: DataFrame, checks: DataFrame, hot_events: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the ``seq`` of each rejected request and the ``reason`` of its first failing check.

    ``writes`` has ``seq``, ``cell`` and ``token``; a null token clears the cell. ``checks`` has
    ``seq``, a ``rank`` within the request, ``token``, whether the token must be ``held`` or free,
    and the failure ``reason``. A check that a token is free also specifies the ``cell`` that its
    request will write it to, which is allowed to hold it already.
    """
    # Measure the checked tokens first to avoid shuffling a large table's stored cells.
    checked_tokens = materialize(checks.select("token").distinct()).withColumn(
        "found", F.lit(True)
    )
    writes = _nullify_unchecked_tokens(
        lookup_size_aware(writes, checked_tokens, "token")
    )
    writes = writes.withColumn("sure", F.col("seq") == STORED_SEQ)
    checks = checks.withColumn("passed", F.lit(None).cast("boolean"))
    rejections, prev_pending_count = [], math.inf
    while True:
        spans = materialize(_with_end_bounds(writes))
        checks = _mark_settled_requests(_evaluate_checks(spans, checks))
        pending_count = _unsettled(checks).filter(F.isnull("passed")).count()
        if not pending_count:
            break
        events = materialize(_contested_events(spans, checks))
        total_events, max_events_per_key = _measure_event_skew(events)
        if total_events <= hot_events:
            checks = _walk(events.withColumn("chain", F.lit(0)), checks)
            break
        if pending_count > prev_pending_count / 2 or max_events_per_key <= hot_events:
            return union_all(
                [
                    *rejections,
                    _resolve_by_pointer_jumping(spans, checks, events, hot_events),
                ]
            )
        rejections.append(_get_rejections(checks))
        writes = _apply_outcomes(spans, checks).select("seq", "cell", "token", "sure")
        checks = _unsettled(checks)
        prev_pending_count = pending_count
    return union_all([*rejections, _get_rejections(checks)])


def _get_rejections(checks: DataFrame) -> DataFrame:
    return checks.filter("settled AND rank = failed_rank").select("seq", "reason")


def _nullify_unchecked_tokens(writes: DataFrame) -> DataFrame:
    """Nullify tokens not ``found`` in any check. Such writes only supersede the previous one."""
    relevant_writes = writes.filter(F.col("found") | (F.col("seq") != STORED_SEQ))
    return relevant_writes.withColumn(
        "token", F.when(F.col("found"), F.col("token"))
    ).drop("found")


def _with_end_bounds(writes: DataFrame) -> DataFrame:
    """Add ``early_end`` (the cell's next write) and ``late_end`` (its next confirmed write)."""
    seq = F.col("seq")
    bounds = {
        "early_end": (F.min, seq),
        "late_end": (F.min, F.when(F.col("sure"), seq)),
    }
    spans = aggregate_preceding(writes, ["cell"], [seq.desc()], **bounds)
    return spans.withColumns(
        {name: F.coalesce(name, F.lit(_MAX_SEQ)) for name in bounds}
    )


def _evaluate_checks(spans: DataFrame, checks: DataFrame) -> DataFrame:
    """Set ``passed`` for checks whose result does not depend on any pending request."""
    seq = F.col("seq")
    cell = F.col("cell")
    late_end = F.col("late_end")
    is_unbounded = late_end == _MAX_SEQ
    aggregated = aggregate_preceding(
        union_all([checks, spans.dropna(subset="token")]),
        ["token"],
        # Checks have a null ``sure``, so they sort before the writes of the same request.
        ["seq", "sure", "cell"],
        surely_until=(F.max, F.when(F.col("sure"), F.col("early_end"))),
        last_end=(F.max, F.when(~is_unbounded, late_end)),
        first_endless=(F.min, F.when(is_unbounded, cell)),
        last_endless=(F.max, F.when(is_unbounded, cell)),
    )
    must_be_held = F.col("held")
    held_until = F.col("surely_until")
    definitely_held = (held_until > seq) | (must_be_held & (held_until == seq))
    all_expired = F.isnull("last_end") | (F.col("last_end") < seq)
    only_own_cell = (F.col("first_endless") == cell) & (F.col("last_endless") == cell)
    definitely_free = all_expired & (F.isnull("first_endless") | only_own_cell)
    verdict = first_match(
        [(definitely_held, must_be_held), (definitely_free, ~must_be_held)]
    )
    return aggregated.filter(F.isnull("sure")).withColumn(
        "passed", F.coalesce("passed", verdict)
    )


def _mark_settled_requests(checks: DataFrame) -> DataFrame:
    """Drop passed checks and flag requests as ``settled`` once outcome and reason are final."""
    request_window = Window.partitionBy("seq")
    rank = F.col("rank")
    failed_rank = F.min(F.when(~F.col("passed"), rank)).over(request_window)
    pending_rank = F.min(F.when(F.isnull("passed"), rank)).over(request_window)
    settled = pending_rank.isNull() | (failed_rank < pending_rank).eqNullSafe(True)
    marked = checks.select(
        *_CHECK_COLUMNS, failed_rank.alias("failed_rank"), settled.alias("settled")
    )
    return materialize(marked.filter(~F.col("passed").eqNullSafe(True)))


def _unsettled(checks: DataFrame) -> DataFrame:
    return checks.filter("NOT settled").select(*_CHECK_COLUMNS)


def _apply_outcomes(spans: DataFrame, checks: DataFrame) -> DataFrame:
    """Confirm the writes of accepted requests and drop those of rejected ones.

    A request that is known to fail, but whose reason is pending, can no longer hold a token. Its
    writes are kept only for the cells in its pending checks, to distinguish those cells from
    other holders.
    """
    outcomes = checks.groupBy("seq", "settled", "failed_rank").agg(
        F.collect_list(F.when(F.isnull("passed"), F.col("cell"))).alias("open_cells")
    )
    may_pass = F.isnull("failed_rank")
    has_pending_check = ~F.col("settled") & F.array_contains(
        "open_cells", F.col("cell")
    )
    retained = lookup(spans, outcomes, "seq").filter(may_pass | has_pending_check)
    token = F.when(may_pass, F.col("token"))
    return retained.withColumns({"sure": F.isnull("settled"), "token": token}).select(
        *spans.columns
    )


def _contested_events(spans: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the pending checks and the writes that could affect them.

    ``turn`` is the ``seq`` of the request that each event depends on. A write whose start and end
    are both confirmed has already resolved every check that it covers.
    """
    is_confirmed = F.col("sure")
    unresolved = spans.filter(~is_confirmed | (F.col("early_end") != F.col("late_end")))
    unresolved = unresolved.withColumn(
        "turn", F.when(is_confirmed, F.col("early_end")).otherwise(F.col("seq"))
    )
    pending = _unsettled(checks).withColumns(
        {"turn": F.col("seq"), "token": F.when(F.isnull("passed"), F.col("token"))}
    )
    return _union_relevant_writes(
        pending, _apply_outcomes(unresolved, checks)
    ).withColumn("flips", F.lit(False))


def _union_relevant_writes(pending_checks: DataFrame, writes: DataFrame) -> DataFrame:
    """Union ``pending_checks`` with all writes to the cells that may hold one of their tokens."""
    checked_tokens = pending_checks.select("token").distinct()
    writes = _nullify_unchecked_tokens(lookup_by_key(writes, checked_tokens, "token"))
    relevant_writes = split_by_match(
        writes, writes.dropna(subset="token"), "cell"
    ).passed
    return union_all([pending_checks, relevant_writes])


def _resolve_by_pointer_jumping(
    spans: DataFrame, checks: DataFrame, events: DataFrame, hot_events: int
) -> DataFrame:
    """Replay the root requests, propagate outcomes to their dependents and return rejections."""
    flagged_spans = lookup_by_key(
        spans, _get_rejections(checks), "seq"
    ).withColumnRenamed("found", "refused")
    dependents = materialize(
        _find_dependent_requests(_with_pointers(events, flagged_spans))
    )
    dependents = jump_to_roots(dependents).withColumnRenamed("node", "seq")
    remaining_checks = checks.join(dependents, "seq", "left_anti")

    # Make each dependent's writes conditional on its root instead.
    root_columns = {
        "turn": F.coalesce("root", "turn"),
        "flips": F.col("flips").eqNullSafe(True),
    }
    events = lookup(events.drop("flips"), dependents.drop("reason"), "seq").withColumns(
        root_columns
    )
    pending_checks, writes = route(materialize(events), F.isnull("sure"))
    to_replay = materialize(
        _union_relevant_writes(pending_checks.filter(F.isnull("root")), writes)
    )
    if count := to_replay.count():
        chains = (
            _with_chain_ids(to_replay)
            if count > hot_events
            else to_replay.withColumn("chain", F.lit(0))
        )
        remaining_checks = _walk(chains, remaining_checks)

    rejections = _get_rejections(remaining_checks)
    outcomes = lookup_by_key(
        dependents, rejections.select(F.col("seq").alias("root")), "root"
    )
    return rejections.union(outcomes.filter("found != flips").select("seq", "reason"))


def _find_dependent_requests(checks_with_pointers: DataFrame) -> DataFrame:
    """Return each request, as ``node``, whose pending checks share one ``parent`` and ``flips``.

    These checks fail together, so ``reason`` is taken from the first.
    """
    pointer = F.col("pointer")
    may_fail = ~pointer.eqNullSafe(_parent_pointer(F.lit(STORED_SEQ), F.lit(False)))
    min_pointer, max_pointer = (
        agg_fn(F.when(may_fail, pointer)) for agg_fn in (F.min, F.max)
    )
    pointers_match = F.every(pointer.isNotNull()) & min_pointer.eqNullSafe(max_pointer)
    requests = checks_with_pointers.groupBy(F.col("seq").alias("node")).agg(
        F.when(pointers_match, F.max(pointer)).alias("pointer"),
        F.min_by("reason", F.when(may_fail, F.col("rank"))).alias("reason"),
    )
    return requests.filter(pointer.isNotNull()).select("node", "pointer.*", "reason")


def _parent_pointer(parent: Column, flips: Column) -> Column:
    """Build a pointer for a check that passes iff ``parent`` is accepted (negated by ``flips``)."""
    return F.struct(parent.alias("parent"), flips.alias("flips"))


def _with_pointers(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the checks, with a ``pointer`` if one request or the initial state determines them."""
    token_writes = events.dropna(subset=["sure", "token"])
    seq = F.col("seq")
    hot_tokens = count_by_key(token_writes, ["token"], "crowd").filter(
        F.col("crowd") > _MAX_COMPETING_WRITES
    )
    next_writes = spans.select("cell", "seq", "early_end", "refused")
    next_writes = next_writes.toDF("cell", "early_end", "second_end", "end_refused")
    write_struct = F.struct(
        "seq", "cell", "sure", "early_end", "second_end", "end_refused", "late_end"
    )
    competing_writes = (
        lookup(token_writes, hot_tokens, "token", "left_anti")
        .join(next_writes, ["cell", "early_end"], "left")
        .groupBy("token")
        .agg(F.collect_list(write_struct).alias("rivals"))
    )

    def may_hold_token(write: Column) -> Column:
        covers_check = (write["seq"] < seq) & (write["late_end"] >= seq)
        return covers_check & ~write["cell"].eqNullSafe(F.col("cell"))

    checks = lookup(
        events.filter(F.isnull("sure")),
        union_all([competing_writes, hot_tokens]),
        "token",
    )
    checks = checks.withColumn(
        "rivals", F.filter(F.coalesce("rivals", F.array()), may_hold_token)
    )
    must_be_held = F.col("held")
    only_write = F.when(F.size("rivals") == 1, F.get("rivals", 0))
    at_most_one_overwrite = only_write["second_end"] >= seq
    not_overwritten = (only_write["early_end"] >= seq) | (
        at_most_one_overwrite & only_write["end_refused"]
    )
    pointer = first_match(
        [
            (F.size("rivals") == 0, _parent_pointer(F.lit(STORED_SEQ), must_be_held)),
            (not_overwritten, _parent_pointer(only_write["seq"], ~must_be_held)),
            (
                only_write["sure"] & at_most_one_overwrite,
                _parent_pointer(only_write["early_end"], must_be_held),
            ),
        ]
    )
    return checks.withColumn(
        "pointer", F.when(F.isnull("passed") & F.isnull("crowd"), pointer)
    )


def _explode_cells_and_tokens() -> Column:
    return F.explode(F.array_compact(F.array("cell", "token"))).alias("shared")


def _measure_event_skew(events: DataFrame) -> tuple[int, int]:
    """Return the total event count and the maximum count for any single token or cell."""
    keys = F.array_append(F.array_compact(F.array("cell", "token")), None)
    counts = count_by_key(
        events.select(F.explode(keys).alias("name")), ["name"], "events"
    )
    is_total = F.isnull("name")
    max_counts = (
        F.zeroifnull(F.max(F.when(cond, F.col("events"))))
        for cond in (is_total, ~is_total)
    )
    return tuple(counts.agg(*max_counts).first())


def _with_chain_ids(events: DataFrame) -> DataFrame:
    """Assign one ``chain`` id to events connected transitively by a request, cell or token."""
    events = events.withColumn("node", F.xxhash64("turn"))
    edges = events.select("node", _explode_cells_and_tokens()).withColumn(
        "shared", F.xxhash64("shared")
    )
    with_components = lookup(events, connected_components(edges), "node")
    return with_components.withColumn("chain", F.coalesce("component", "node"))


def _walk(events: DataFrame, checks: DataFrame) -> DataFrame:
    """Resolve the pending checks by replaying each ``chain`` in order.

    Within a request, checks come first, then confirmed expirations, then writes.
    """
    kinds = F.when(F.isnull("sure"), F.lit([_CHECKING])).otherwise(
        F.lit([_WRITING, _ENDING])
    )
    exploded = events.withColumn("kind", F.explode(kinds))
    is_end = F.col("kind") == _ENDING
    exploded = exploded.withColumn(
        "seq", F.when(is_end, F.col("late_end")).otherwise(F.col("seq"))
    )
    sorted_events = (
        exploded.select(*_ChainEvent._fields)
        .repartition("chain")
        .sortWithinPartitions("chain", "seq", "kind")
    )
    verdicts = sorted_events.mapInArrow(
        _replay_chains, "seq bigint, rank int, verdict boolean"
    )
    evaluated = checks.join(verdicts, ["seq", "rank"], "left")
    return _mark_settled_requests(
        evaluated.withColumn("passed", F.coalesce("passed", "verdict"))
    )


class _ChainEvent(NamedTuple):
    chain: int
    seq: int
    kind: int
    turn: int
    flips: bool
    cell: str | None
    token: str | None
    sure: bool | None
    rank: int | None
    held: bool | None
    passed: bool | None


def _replay_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"seq": pa.int64(), "rank": pa.int32(), "verdict": pa.bool_()})
    events = (
        event
        for batch in batches
        for event in map(_ChainEvent, *batch.to_pydict().values())
    )
    chains = groupby(events, attrgetter("chain"))
    verdicts = (
        verdict for _, chain in chains for verdict in _iter_chain_verdicts(chain)
    )
    while chunk := list(islice(verdicts, _VERDICTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def _iter_chain_verdicts(
    chain: Iterable[_ChainEvent],
) -> Iterator[tuple[int, int, bool]]:
    """Yield the results of one chain's pending checks, tracking rejections and cell state."""
    token_by_cell = {}
    holder_counts = Counter()
    rejected_seqs = set()
    for event in chain:
        if event.kind == _CHECKING:
            passed = event.passed
            if passed is None:
                other_holders = holder_counts[event.token] - (
                    token_by_cell.get(event.cell) == event.token
                )
                passed = (other_holders > 0) == event.held
                yield event.seq, event.rank, passed
            if not passed:
                rejected_seqs.add(event.seq)
        elif (
            event.kind == _ENDING
            or event.sure
            or (event.turn in rejected_seqs) == event.flips
        ):
            if (released_token := token_by_cell.pop(event.cell, None)) is not None:
                holder_counts[released_token] -= 1
                if not holder_counts[released_token]:
                    del holder_counts[released_token]
            if event.kind == _WRITING and event.token is not None:
                token_by_cell[event.cell] = event.token
                holder_counts[event.token] += 1
