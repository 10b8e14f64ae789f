"""Mixes sources to target weights by systematic sampling.

If a source's target is 1.3 times its word count, each of its documents has a sampling rate of 1.3.
Documents are assigned consecutive intervals of that length, shifted by one random offset per
source, and are emitted once for every integer in their interval. Each copy count is therefore the
rate rounded up or down, and equals the rate in expectation. Documents are sorted by size, so a
source's sampled word count differs from its target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.corpus import row_key, words
from tidemill.operators.frames import literal_array, literal_table, route
from tidemill.operators.joins import lookup, lookup_size_aware
from tidemill.operators.ordering import aggregate_preceding, number_rows, number_within
from tidemill.workspace import materialize

# Fixed-point scale for sampling rates, which keeps their sums exact in any order.
_PARTS = 2**24

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``weigh`` adds a ``weight`` to a DataFrame with one row per ``source``.

    ``budget`` times the total word count is allocated to sources by weight. Each source is capped
    at ``max_epochs`` times its own word count, and the excess is redistributed by weight.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name; ``None`` matches a null source."""
    _validate_weights([default, *weights.values()])

    def add_weights(sources: DataFrame) -> DataFrame:
        records = ({"name": name, "weight": weight} for name, weight in weights.items())
        weights_df = literal_table(
            sources.sparkSession, records, "name string, weight double"
        )
        joined = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": default})

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles ``weights`` over sources in code point order, nulls last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "place", start=0)
        weight_index = (F.col("place") % len(weights)).cast("int")
        weight = F.get(literal_array(weights, "double"), weight_index)
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the copy count for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken``
    (words sampled), ``copies`` and ``source``. Null text has size 0, and rows with a null source
    are treated as one source. Sources with no words or zero weight contribute nothing. Each
    duplicate row gets its own copy count. The result depends on the rows and the seed, but not on
    row order or partitioning. Texts are never truncated, empty input returns no rows, and extra
    columns are ignored.
    """
    n_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = _sample_copies(docs, config)
    return plan.select(
        "key.doc_id", "size", "source_size", "target", n_words, "copies", "source"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit one row per sampled copy, adding or replacing a 1-based ``copy_no`` column."""
    min_copies = F.min("copies")
    extra = (F.sum("copies") - min_copies * F.count("*")).alias("extra")
    plan = (
        _sample_copies(docs, config)
        .groupBy("key")
        .agg(min_copies.alias("copies"), extra)
    )
    uniform, nonuniform = route(
        materialize(plan.filter("copies + extra > 0")), F.col("extra") == 0
    )
    keyed_docs = docs.select(
        row_key("text", "source").alias("key"), F.struct("*").alias("row")
    )
    # The plan has a row for nearly every document, so it should never be broadcast.
    sampled = lookup(keyed_docs, uniform, "key", "inner").select("row", "copies")
    if not nonuniform.isEmpty():
        sampled = sampled.union(_distribute_copies(keyed_docs, nonuniform))
    exploded = sampled.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))
    numbered = exploded.withColumn(
        "row", F.col("row").withField("copy_no", F.col("copy_no"))
    )
    return numbered.select("row.*")


def add_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``weight`` and ``target`` columns to a DataFrame of ``source`` and ``source_size``."""
    weighted = materialize(config.weigh(sources))
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total, n_capped, capped_words, uncapped_weight = weighted.agg(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return weighted.withColumn("target", F.least(weight * scale, cap))
        scale = (config.budget * total - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _sample_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``key``, ``size`` and sampled ``copies``, with its source's statistics."""
    size = F.size(words()).cast("long").alias("size")
    sizes = docs.select(
        row_key("text", "source").alias("key"), _null_safe_source_key(), size
    )
    doc_sizes = _with_tie_breaker(sizes)
    sources = doc_sizes.groupBy("group.source").agg(F.sum("size").alias("source_size"))
    targets = add_source_targets(materialize(sources), config).select(
        "*", _null_safe_source_key()
    )

    rate = F.round(F.zeroifnull(F.try_divide("target", "source_size")) * _PARTS).cast(
        "long"
    )
    rates = lookup_size_aware(doc_sizes, targets, "group", "inner").withColumn(
        "share", rate
    )
    order = [F.desc("size"), "key.content", "key.doc_id", "tie"]
    prefix_sums = aggregate_preceding(
        rates, ["source"], order, before=(F.sum, F.col("share"))
    )
    start = F.zeroifnull("before") + F.pmod(
        F.xxhash64("source", F.lit(config.seed)), _PARTS
    )
    copies = F.floor((F.pmod(start, _PARTS) + F.col("share")) / _PARTS)
    return prefix_sums.withColumn("copies", copies.cast("int"))


def _distribute_copies(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Assign ``copies`` to each ``row`` of a ``key``, plus one more to its first ``extra`` rows."""
    duplicates = _with_tie_breaker(lookup_size_aware(keyed_docs, plan, "key", "inner"))
    numbered = number_within(
        duplicates, ["key"], [F.xxhash64(F.to_json("row")), "tie"], "place"
    )
    copies = F.col("copies") + (F.col("place") <= F.col("extra")).cast("int")
    return numbered.select("row", copies.alias("copies")).filter("copies > 0")


def _with_tie_breaker(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``tie`` column so heavily duplicated rows can span tasks."""
    return materialize(df.withColumn("tie", F.monotonically_increasing_id()))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("group")


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and none below zero.")
