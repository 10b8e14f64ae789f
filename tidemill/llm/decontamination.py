"""Finds benchmark items in documents, even where their numbers, names or units were changed.

Texts are normalised to *templates*: lower-case words without punctuation, with a typed placeholder
(a *slot*) for each number, name and unit. Template windows of documents are hash-joined with those
of the items. Windows that match at the same offset form an *alignment*, which binds each slot of
the item to a word of the document. A true variant of a question binds consistently, replacing every
"Ann" with "Bob"; text that only has the same structure does not, and is not counted. A text with a
multi-word name or number is tokenised a second time with each as one slot, so that "Ann" can match
"Mary Jane". A third tokenisation also merges each number with its unit, so that "$3" can match
"4 dollars" and "120 km" can match "300km". Pronouns change with the names, so "she" and "he" are
normalised to the same word.

Many sentences match a short template by chance, so a variant also needs a minimum *evidence* score.
Unchanged words add to it, informative ones more than common ones, and so does a changed slot that
recurs with its new value.

The template of a slot-only window, such as a row of figures, is too generic to indicate a leak.
Alone it matches only verbatim, but its template can extend any alignment that has a literal word.

A *common window* such as "which of the following is the best answer" is a hot join key: it would
pair every document that contains it with every item that does. Where it is too short to establish
a leak alone, it is matched only within the candidate pairs that other windows have produced, which
loses no match.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.corpus import semi_join, row_key, text_or_empty, anti_join
from tidemill.operators.aggregates import count_by_key, last_per_key
from tidemill.operators.frames import Routed, evaluate_once, route
from tidemill.operators.joins import (
    BROADCAST_BYTES,
    fits_broadcast,
    lookup,
    lookup_size_aware,
)
from tidemill.workspace import materialize

# A window that occurs in the benchmark more often than this is treated as common.
COMMON_WINDOW_THRESHOLD = 16

# Minimum unchanged non-numeric words in a variant. Unrelated lists can share one, such as "and".
_MIN_UNCHANGED_WORDS = 2

# Evidence weights of an unchanged word (informative, common) and a changed slot (recurring, not).
_TELLING = 2.0
_COMMON = 1.0
_CONFIRMED = 2.0
_REFILLED = 0.5

# Position offset between a text's tokenisations, so that no alignment mixes two of them.
_READING_STRIDE = 2**29

# Numbers that are usually written out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and the like. Each may also end in "s".
UNITS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches
    foot feet ft yard mile mph kph mg kg milligram gram kilogram ton tonne ounce oz pound lb ml
    liter litre gallon quart pint cup second minute hour day week month year cent dollar euro yen
    rupee percent degree watt volt joule newton calorie byte kb mb gb
""".split()

# Symbols that are units only after a number.
UNIT_SYMBOLS = ["m", "g", "l", "h", "s", "hr", "hrs", "min", "mins", "sec", "secs"]

# Pronouns that change with the person named.
PRONOUNS = ["he", "she", "him", "her", "his", "hers", "himself", "herself"]

# Words that are capitalised because they start a sentence, not because they are proper nouns.
SENTENCE_OPENERS = """
    a an the this that these those there here he she it we you they his her its our your their my
    what which who whom whose when where why how if in on at of for from to with by as after before
    and but or so then each every all some no is are was were do does did can could will would
    find calculate compute solve determine suppose assume let given write choose explain
""".split()

# Letters and digits; a point, comma, colon or slash between digits stays inside the number.
_TOKEN = r"[\p{L}\p{M}\p{N}]++(?:(?<=[0-9])[.,:/][0-9][\p{L}\p{M}\p{N}]*+)*+"
_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(SENTENCE_OPENERS)})\b)[\p{{L}}\p{{M}}]++"
)
_PREFIXED_SURNAME = r"[OD]['’]\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_NAME_SEPARATOR = (
    r"(?:[ -]| (?:van|von|de|da|del|bin) | \p{Lu}\. |(?<=\b(?:Mrs?|Ms|Dr))\. )"
)
_COMPOUND_NAME = rf"{_NAME}(?:{_NAME_SEPARATOR}(?:{_NAME}|{_PREFIXED_SURNAME}))++|{_PREFIXED_SURNAME}"
_WORD_END = r"(?![\p{L}\p{N}])"
_NUMBER = rf"(?i:{'|'.join(NUMBER_WORDS)}){_WORD_END}"
_NUMBER_SEPARATOR = r"(?:[ -]|(?<=hundred|thousand|llion) and )"
_COMPOUND_NUMBER = (
    rf"(?:{_NUMBER}|[0-9]++(?:\.[0-9]++)?|(?:half )?[Aa](?= (?:dozen|hundred|thousand|.illion)))"
    rf"(?:{_NUMBER_SEPARATOR}{_NUMBER}| [0-9]/[0-9]++| and a half{_WORD_END})++"
)
_UNIT_WORDS = UNITS + [f"{unit}s" for unit in UNITS]
_UNIT_SUFFIX = rf"[ -](?i:{'|'.join(_UNIT_WORDS + UNIT_SYMBOLS)}){_WORD_END}"
# The second tokenisation merges multi-word names and numbers; the third also merges their units.
_COMPOUND_TOKEN = f"{_COMPOUND_NUMBER}|{_COMPOUND_NAME}|{_TOKEN}"
_QUANTITY_TOKEN = rf"(?>{_COMPOUND_NUMBER}|{_NUMBER}|(?=[0-9]){_TOKEN}){_UNIT_SUFFIX}|{_COMPOUND_TOKEN}"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that define a leak.

    An item is compared in windows of ``window`` words, or as a whole if it is shorter; one with
    fewer than ``min_item_words`` is too generic to be a leak, and is only reported as a *mention*.
    An item's consistent alignments must cover ``min_words`` of its words or the fraction
    ``min_coverage`` of them. An alignment is consistent when at least the fraction
    ``min_consistency`` of its slots adds no conflicting binding. A variant needs a score of
    ``min_evidence``, to which a common word adds 1 and an informative word 2.
    """

    window: int = 8
    min_item_words: int = 5
    min_words: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.8
    min_evidence: float = 10


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
    stock_uses: int = COMMON_WINDOW_THRESHOLD,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and item (``item_id``, ``text``) in it.

    The columns are ``doc_id``, ``item_id``, ``matched_words``, their ``coverage`` of the item,
    whether any slot was changed (``reparameterised``) and the document's ``key``. Null and empty
    texts match nothing, null ids are reported as null, and duplicate rows in either table count
    once. Texts are never truncated, an empty table yields no rows, and extra columns are ignored.
    ``broadcast_bytes`` and ``stock_uses`` (the common-window threshold) affect only the query
    plan, never the result.
    """
    index = materialize(_item_windows(benchmark, config))
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        config.window
    ]
    slot_only_index = index.filter("shape IS NOT NULL").drop("width", "window")
    common_index, index = (
        part.drop("width", "shape")
        for part in _split_common_windows(index, config, stock_uses)
    )
    keyed_docs = docs.select(
        row_key("text").alias("key"), text_or_empty().alias("text")
    )

    def build_windows(texts: DataFrame) -> DataFrame:
        templates = _build_templates(texts).withColumn(
            "width", F.explode(F.lit(widths))
        )
        start = F.col("start") + F.col("reading") * _READING_STRIDE
        return (
            _hash_windows(templates, config.window)
            .withColumn("start", start)
            .drop("reading")
        )

    def build_candidate_windows(candidates: DataFrame) -> DataFrame:
        return build_windows(
            semi_join(
                keyed_docs,
                F.col("key"),
                materialize(candidates.select("key").distinct()),
            )
        )

    if fits_broadcast(index, broadcast_bytes):
        hits = build_windows(keyed_docs).join(F.broadcast(index), "window")
    else:
        # Shuffle only hashes for the full corpus, and words only for documents that have a hit.
        window_hashes = build_windows(keyed_docs).select("key", "window")
        matched_hashes = lookup(
            window_hashes, index.select("window").distinct(), "window", "left_semi"
        )
        keyed_docs = semi_join(
            keyed_docs,
            F.col("key"),
            materialize(matched_hashes.select("key").distinct()),
        )
        hits = lookup(build_windows(keyed_docs), index, "window", "inner")

    if not common_index.isEmpty():
        hits = materialize(hits)
        candidates = lookup(
            hits.select("key", "item").distinct(), common_index, "item", "inner"
        )
        common_windows = semi_join(
            build_candidate_windows(candidates),
            F.col("window"),
            common_index.select("window").distinct(),
        )
        hits = hits.unionByName(common_windows.join(candidates, ["key", "window"]))

    if not slot_only_index.isEmpty():
        hits = materialize(hits)
        seeds = hits.filter("shape IS NULL").select("key", "item", _offset()).distinct()
        candidates = lookup(seeds, slot_only_index, "item", "inner")
        candidates = candidates.withColumn(
            "start", F.col("item_start") + F.col("offset")
        ).drop("offset")
        slot_only_windows = build_candidate_windows(candidates).filter(
            "shape IS NOT NULL"
        )
        hits = hits.unionByName(
            slot_only_windows.join(candidates, ["key", "start", "shape"])
        )
    return _select_leaks(_alignments(hits), config)


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag each input row as contaminated or clean.

    Returns ``doc_id``, ``contaminated``, ``item_ids``, ``coverage``, ``reparameterised`` and
    ``mentioned_ids``. ``coverage`` is the maximum over matched items, or 0 for a clean document.
    ``mentioned_ids`` lists items that appear verbatim but are too short to count as contamination.
    """
    leaks_by_doc = materialize(
        find_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    flagged = lookup_size_aware(
        docs.select(row_key("text").alias("key")), leaks_by_doc, "key"
    )
    return lookup_size_aware(
        flagged, _find_short_item_mentions(docs, benchmark, config), "key"
    ).select(
        "key.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("coverage").alias("coverage"),
        F.col("reparameterised").eqNullSafe(True).alias("reparameterised"),
        F.coalesce("mentioned_ids", F.array()).alias("mentioned_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns."""
    contaminated_keys = find_leaks(docs, benchmark, config).select("key").distinct()
    return anti_join(docs, row_key("text"), materialize(contaminated_keys))


def _find_short_item_mentions(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find verbatim matches of items too short to be leaks, as ``mentioned_ids`` per ``key``."""
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN), 0).alias(
        "words"
    )
    items = benchmark.select("item_id", words).withColumn("width", F.size("words"))
    items = items.filter(F.col("width").between(1, config.min_item_words - 1))
    widths = [row.width for row in items.select("width").distinct().collect()]
    phrases = items.groupBy(F.xxhash64("words").alias("phrase"))
    phrases = materialize(phrases.agg(F.collect_set("item_id").alias("item_ids")))

    texts = docs.filter(F.lit(bool(widths))).select(row_key("text").alias("key"), words)
    starts = evaluate_once(texts, "words").select(
        "*", F.posexplode("words").alias("start", "word")
    )
    hashes = (
        F.xxhash64(F.slice("words", F.col("start") + 1, width))
        for width in widths or [1]
    )
    windows = starts.select("key", F.explode(F.array(*hashes)).alias("phrase"))
    matches = lookup_size_aware(windows, phrases, "phrase", "inner")
    by_doc = matches.select("key", F.explode("item_ids").alias("item_id")).groupBy(
        "key"
    )
    return materialize(
        by_doc.agg(F.sort_array(F.collect_set("item_id")).alias("mentioned_ids"))
    )


def _build_templates(rows: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per tokenisation, with lower-case ``words`` and ``template``.

    ``reading`` is the tokenisation's index. ``joins_units`` marks the tokenisation that merges
    numbers with their units, and is null for a text without one.
    """
    text = F.col("text")
    has_compound_name = text.rlike(
        rf"\p{{Lu}}(?:\p{{Ll}}[\p{{L}}\p{{M}}]*+{_NAME_SEPARATOR}|['’])\p{{Lu}}"
    )
    base_df = evaluate_once(rows.withColumn("plain", _reading(text, _TOKEN)), "plain")
    has_number = F.array_contains("plain.template", "<number>")
    has_unit = F.arrays_overlap("plain.template", F.lit(["<unit>", *UNIT_SYMBOLS]))
    compound_tokens = F.when(
        has_number | has_compound_name, _reading(text, _COMPOUND_TOKEN)
    )
    token_cols = {
        "apart": F.array_distinct(F.array_compact(F.array("plain", compound_tokens))),
        "third": F.when(has_number & has_unit, _reading(text, _QUANTITY_TOKEN)),
    }
    has_merged_units = ~F.array_contains("apart", F.col("third"))
    other_cols = rows.drop("text").columns
    tokenisations = F.when(
        has_merged_units, F.array_append("apart", F.col("third"))
    ).otherwise(F.col("apart"))
    tokenised = evaluate_once(base_df.withColumns(token_cols), *token_cols).select(
        *other_cols,
        F.when(has_merged_units, F.size("apart")).alias("third"),
        tokenisations.alias("every"),
    )
    tokenised = tokenised.select(
        *other_cols, "third", F.posexplode("every").alias("reading", "read")
    )
    joins_units = (F.col("reading") == F.col("third")).alias("joins_units")
    return tokenised.select(*other_cols, "reading", joins_units, "read.*")


def _reading(text: Column, token: str) -> Column:
    def build_struct(raw_tokens: Column) -> Column:
        return _let(
            F.transform(raw_tokens, lambda word: F.lower(word)),
            lambda words: F.struct(
                words.alias("words"),
                F.zip_with(raw_tokens, words, to_placeholder).alias("template"),
            ),
        )

    def to_placeholder(raw_token: Column, word: Column) -> Column:
        if token == _TOKEN:
            return _placeholder(raw_token, word)
        is_compound = reduce(or_, map(word.contains, " -'’"))
        is_number = raw_token.rlike(
            f"^(?:[0-9]|{_COMPOUND_NUMBER}|{_NUMBER}{_UNIT_SUFFIX}$)"
        )
        slot = F.when(is_number, "<number>").otherwise("<name>")
        return F.when(is_compound, slot).otherwise(_placeholder(raw_token, word))

    return _let(F.regexp_extract_all(text, F.lit(token), 0), build_struct)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _placeholder(raw_token: Column, word: Column) -> Column:
    starts_with_digit = (word >= "0") & (word < ":")
    is_mixed_case = (raw_token != word) & (raw_token != F.upper(raw_token))
    vocab_placeholder = F.when(word.isin(NUMBER_WORDS), "<number>").when(
        word.isin(_UNIT_WORDS), "<unit>"
    )
    return (
        F.when(starts_with_digit, "<number>")
        .when(
            word.isin(NUMBER_WORDS + _UNIT_WORDS + PRONOUNS),
            vocab_placeholder.otherwise(PRONOUNS[0]),
        )
        .when(is_mixed_case & ~word.isin(SENTENCE_OPENERS), "<name>")
        .otherwise(word)
    )


def _hash_windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Return a row per hash of each ``width``-word window, with ``start``, ``words``, ``template``.

    A window with a literal word is hashed by its template; a slot-only window stores that hash in
    ``shape`` instead. A window that is mostly slots is also hashed by its words, which finds
    verbatim rows of figures, and copies whose capitalisation makes every word look like a name.
    """
    width, start = F.col("width"), F.col("start")
    last_start = F.size("words") - width
    windows = templates.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    template = [
        F.when(width > n, F.get("template", start + n)) for n in range(max_width)
    ]
    n_slots = reduce(
        add, (F.when(token.startswith("<"), 1).otherwise(0) for token in template)
    )
    windows = windows.withColumn("slots", n_slots)
    n_slots = F.col("slots")
    slices = {name: F.slice(name, start + 1, width) for name in ("words", "template")}
    words_hash = F.xxhash64(slices["words"])
    template_hash = F.xxhash64(slices["template"])
    hashes = (
        F.when(2 * n_slots <= width, F.array(template_hash))
        .when(n_slots < width, F.array(template_hash, words_hash))
        .otherwise(F.array(words_hash))
    )
    hashed = windows.withColumn("window", F.explode(hashes))
    return hashed.withColumns(
        {"shape": F.when(n_slots == width, template_hash), **slices}
    ).drop("slots")


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows in original and lower case, so that lower-cased copies match."""
    item = F.struct("item_id", F.xxhash64("text").alias("content")).alias("item")
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    items = _build_templates(
        benchmark.filter("text IS NOT NULL").select(item, case_variants)
    )
    length = F.size("words")
    eligible_items = items.filter(length >= config.min_item_words).withColumns(
        {"item_length": length, "width": F.least(length, F.lit(config.window))}
    )
    windows = (
        _hash_windows(eligible_items, config.window)
        .drop("template", "reading")
        .distinct()
    )
    item_cols = ("start", "words", "joins_units")
    return windows.withColumnsRenamed({name: f"item_{name}" for name in item_cols})


def _split_common_windows(
    index: DataFrame, config: MatchConfig, stock_uses: int
) -> Routed:
    """Split the index into common windows and the rest.

    An item's most frequent windows are split off only while they cover too few words for a leak.
    """
    common_counts = materialize(
        count_by_key(index, ["window"], "uses").filter(F.col("uses") > stock_uses)
    )
    if common_counts.isEmpty():
        return route(index, F.lit(False))
    item_keys = ["item", "item_length"]
    # Slot-only windows generate no candidate pairs, but add to the coverage of common windows.
    slot_only_index = index.filter("shape IS NOT NULL").withColumn(
        "uses", F.lit(math.inf)
    )
    by_word = (
        lookup(index, common_counts, "window", "inner")
        .unionByName(slot_only_index)
        .withColumn("position", F.explode(_item_positions()))
        .groupBy(*item_keys, "position")
        .agg(F.max("uses").alias("uses"))
    )
    min_coverage_words = F.floor(F.col("item_length") * config.min_coverage)
    max_common_words = F.greatest(
        F.least(min_coverage_words, F.lit(config.min_words)) - 1, F.lit(0)
    ).cast("int")
    cutoff = F.get(
        F.sort_array(F.collect_list("uses"), asc=False), max_common_words
    ).alias("cut")
    with_cutoff = lookup(index, common_counts, "window").join(
        by_word.groupBy(*item_keys).agg(cutoff), item_keys, "left"
    )
    return route(materialize(with_cutoff), F.col("uses") > F.zeroifnull("cut")).select(
        *index.columns
    )


def _item_positions() -> Column:
    return F.sequence("item_start", F.col("item_start") + F.col("width") - 1)


def _offset() -> Column:
    return (F.col("start") - F.col("item_start")).alias("offset")


def _alignments(hits: DataFrame) -> DataFrame:
    """Aggregate hits by document, item and offset into matched ``positions`` and slot bindings.

    Tokenisations that treat units differently are not compared: they would align in short
    fragments, each consistent by itself even where the full match is not.
    """
    verbatim = (F.col("words") == F.col("item_words")).alias("verbatim")
    positions = _item_positions().alias("position")
    pair = F.explode(F.arrays_zip(positions, "template", "item_words", "words")).alias(
        "pair"
    )
    aligned = (
        hits.filter("(joins_units = item_joins_units) IS NOT FALSE")
        .select("key", "item", "item_length", _offset(), verbatim, pair)
        .groupBy("key", "item", "item_length", "offset")
        .agg(
            F.collect_set("pair").alias("pairs"),
            F.bool_or("verbatim").alias("verbatim"),
        )
        .withColumn("slots", F.filter("pairs", lambda x: x["template"].startswith("<")))
    )
    bindings = F.transform(
        "slots", lambda slot: F.concat_ws("=", slot["item_words"], slot["words"])
    )
    n_conflicts = F.size(F.array_distinct(bindings)) - F.size(
        F.array_distinct("slots.item_words")
    )
    n_slots = F.size("slots")
    unchanged = F.filter(
        "pairs",
        lambda x: (x["item_words"] == x["words"]) & (x["template"] != "<number>"),
    )
    return aligned.filter(
        F.col("verbatim") | (F.size(unchanged) >= _MIN_UNCHANGED_WORDS)
    ).withColumns(
        {
            "positions": F.transform("pairs", _with_evidence),
            "consistency": F.when(
                n_slots > 0, (n_slots - n_conflicts) / n_slots
            ).otherwise(1),
            "changed": F.exists("pairs", _is_changed),
        }
    )


def _is_changed(pair: Column) -> Column:
    """Check whether the document's token differs from the item's.

    Truncation at an alignment boundary is ignored, since two tokenisations of the same text
    differ where the boundary falls inside a multi-word name.
    """
    item_token, doc_token = (
        F.concat(F.lit(" "), F.translate(pair[name], "'’-", "   "), F.lit(" "))
        for name in ("item_words", "words")
    )
    is_boundary = pair["position"].isin(
        F.array_min("pairs.position"), F.array_max("pairs.position")
    )
    is_truncated = (
        item_token.contains(doc_token) | doc_token.contains(item_token)
    ) & is_boundary
    return F.when(pair["item_words"] != pair["words"], ~is_truncated).otherwise(False)


def _with_evidence(pair: Column) -> Column:
    word = pair["words"]
    is_unchanged = pair["words"] == pair["item_words"]

    def is_prior_occurrence(slot: Column) -> Column:
        is_same_binding = (slot["item_words"] == pair["item_words"]) & (
            slot["words"] == word
        )
        return is_same_binding & (slot["position"] < pair["position"])

    evidence = (
        F.when(
            is_unchanged,
            F.when(word.isin(SENTENCE_OPENERS), _COMMON).otherwise(_TELLING),
        )
        .when(F.exists("slots", is_prior_occurrence), _CONFIRMED)
        .otherwise(_REFILLED)
    )
    return F.struct(pair["position"].alias("position"), evidence.alias("evidence"))


def _select_leaks(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    """Apply the leak thresholds and keep the best match for each document and item.

    Each tokenisation of an item has its own length. Of those that meet the thresholds, the one
    with the highest coverage is reported.
    """
    group_keys = ["key", "item", "item_length"]
    by_word = (
        alignments.filter(F.col("consistency") >= config.min_consistency)
        .select(*group_keys, "changed", F.inline("positions"))
        .groupBy(*group_keys, "position")
        .agg(F.max("evidence"), F.bool_or("changed"), F.bool_or(~F.col("changed")))
        .toDF(*group_keys, "position", "evidence", "changed", "copied")
    )
    match_stats = by_word.groupBy(*group_keys).agg(
        F.count("*").cast("int").alias("matched_words"),
        (F.count("*") / F.col("item_length")).alias("coverage"),
        F.bool_or("changed").alias("reparameterised"),
        F.count_if("copied").alias("copied_words"),
        F.sum("evidence").alias("evidence"),
    )

    def has_enough_words(count_col: str) -> Column:
        meets_min_words = F.col(count_col) >= config.min_words
        return meets_min_words | (
            F.col(count_col) / F.col("item_length") >= config.min_coverage
        )

    is_variant = has_enough_words("matched_words") & (
        F.col("evidence") >= config.min_evidence
    )
    leaks = match_stats.filter(has_enough_words("copied_words") | is_variant)
    return last_per_key(
        leaks, ["key", "item"], F.struct("coverage", "item_length")
    ).select(
        "key.doc_id",
        "item.item_id",
        "matched_words",
        "coverage",
        "reparameterised",
        "key",
    )
