"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    add_conflicting_columns,
    documents,
    random_text,
)
from tests.support import (
    append_parquet_file,
    create_arrow_table,
    assert_same_rows,
    create_df,
    run_sql,
    collect_tuples,
)
from tidemill.llm import decontamination, queries

QUESTION_TEMPLATE = (
    "{0} rides {2} {3} to the mill while {1} walks {4} {3} to the harbour. If {5} rests for 10 "
    "minutes and {6} does not stop, how much earlier does {7} arrive?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "Bob", 12, "km", 3, "Ann", "Bob", "Ann"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Why does the tide turn twice?"),
    (3, "17 + 25 = 42, 8 * 9 = 72, 100 / 4 = 25, 6 - 1 = 5"),
    (4, "Yes or no"),
    (5, None),
]
CASES = {
    f"{random_text(1, 30)} {ORIGINAL_QUESTION} {random_text(2, 30)}": (1, False),
    f"{random_text(3, 60_000)} {ORIGINAL_QUESTION}": (1, False),
    ORIGINAL_QUESTION.lower().replace(" ", ",\n"): (1, False),
    ORIGINAL_QUESTION.upper(): (1, False),
    " ".join(ORIGINAL_QUESTION.split()[:14]): (1, False),
    QUESTION_TEMPLATE.format(
        "Zoë", "Li", "1,200.5", "miles", "six", "Zoë", "Li", "Zoë"
    ): (1, True),
    "So: why does the tide turn twice, then?": (2, False),
    BENCHMARK_ITEMS[3][1]: (3, False),
    QUESTION_TEMPLATE.format("Zoë", "Li", 5, "km", 6, "Omar", "Pia", "Raj"): None,
    " ".join(ORIGINAL_QUESTION.split()[:9]): None,
    " ".join(map(str, range(500))): None,
    "1," * 50_000: None,
    "Yes or no": None,
    "": None,
    None: None,
}


@pytest.fixture
def benchmark(spark):
    return add_conflicting_columns(
        create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7], ids=["shuffled", "broadcast"])
def test_detects_only_copies_and_consistent_variants(spark, benchmark, broadcast_bytes):
    leaks = decontamination.find_leaks(
        documents(spark, CASES), benchmark, broadcast_bytes=broadcast_bytes
    )
    expected = [(n, *leak) for n, leak in enumerate(CASES.values()) if leak]
    assert_same_rows(leaks.select("doc_id", "item_id", "reparameterised"), expected)


def number_sequence_text(start, count):
    return ", ".join(map(str, range(start, start + count)))


@pytest.mark.parametrize(
    "plan",
    [{}, {"broadcast_bytes": 0, "stock_uses": 0}],
    ids=["broadcast", "shuffled with stock"],
)
def test_fully_matches_variants_of_placeholder_heavy_questions(spark, plan):
    race_template = (
        "{} ran {} {} in {} minutes and {} ran {} {} in {} minutes. Who was faster?"
    )
    debts_template = "{} owes {} 5 euros, {} owes {} 6 euros, {} owes {} 7 euros."
    items = [
        race_template.format("Tom", 5, "km", 30, "Ann", 8, "km", 45),
        f"What is the mean: {number_sequence_text(100, 20)}?",
        debts_template.format(*["Tom", "Ann"] * 3),
        f"{number_sequence_text(200, 20)} and 7 have which median?",
        "why do rivers near old harbours run backwards",
    ]
    cases = {
        race_template.format("Bob", 7, "miles", 50, "Eve", 9, "miles", 55): (
            0,
            18,
            True,
        ),
        f"So what is the mean: {number_sequence_text(300, 20)}?": (1, 24, True),
        debts_template.format(*["Bob", "Eve"] * 3): (2, 15, True),
        f"{number_sequence_text(300, 30)} and 9 have which median?": (3, 25, True),
        items[4].title(): (4, 8, False),
        debts_template.format("Bob", "Eve", "Li", "Omar", "Pia", "Raj"): None,
        f"see pages {number_sequence_text(300, 30)} and 400": None,
        f"{number_sequence_text(100, 8)}, {number_sequence_text(300, 30)}": None,
    }
    benchmark = create_df(spark, "item_id bigint, text string", [*enumerate(items)])
    leaks = decontamination.find_leaks(documents(spark, cases), benchmark, **plan)
    leaks = leaks.select("doc_id", "item_id", "matched_words", "reparameterised")
    assert sorted(collect_tuples(leaks)) == [
        (n, *leak) for n, leak in enumerate(cases.values()) if leak
    ]


def test_matches_multiword_placeholders_and_ignores_coincidental_overlap(spark):
    apples_template = (
        "{0} has {2} apples and gives 2 to {1}. How many apples does {0} have left?"
    )
    speed_template = "A train covers {} km in {} hours. What is its speed?"
    items = [
        apples_template.format("Ann", "Tom", 5),
        speed_template.format("two hundred and ten", 2),
    ]
    items += ["Who wrote Pride and Prejudice?", "Yes or no", "Paris", "?"]
    cases = {
        apples_template.format("Mary Jane", "John F. Smith", "twenty-five"): (
            [0],
            True,
            [],
        ),
        f"If {apples_template.format('Dr. Li', 'Jean-Luc de Vries', '2 million')}": (
            [0],
            True,
            [],
        ),
        speed_template.format(60, "twenty-five"): ([1], True, []),
        "Shakespeare was the man who wrote Romeo and Juliet.": ([], False, []),
        "Who wrote Romeo and Juliet? Who wrote Pride and Prejudice?": ([2], True, []),
        "PARIS: yes, or no? Paris!": ([], False, [3, 4]),
        "Parisian yes or": ([], False, []),
    }
    benchmark = create_df(spark, "item_id bigint, text string", enumerate(items))
    flagged_df = decontamination.flag_documents(documents(spark, cases), benchmark)
    actual = flagged_df.select("doc_id", "item_ids", "reparameterised", "mentioned_ids")
    assert_same_rows(actual, [(n, *flags) for n, flags in enumerate(cases.values())])


PLACEHOLDER_VALUES = {
    "name": ["Ann", "Bo", "Cy", "Mary Jane", "John Smith", "Jean-Luc", "Ana de Sousa"],
    "number": [
        "3",
        "12",
        "4.5",
        "six",
        "twenty-five",
        "one hundred and two",
        "7 million",
    ],
    "unit": ["km", "miles", "hours", "kg", "euros", "litres", "days"],
}


def template_pattern(template):
    """Compile a regex where a placeholder matches any value of its kind and repeats must agree."""
    seen = set()

    def placeholder_to_regex(match):
        kind, is_new = match[1], match[1] not in seen
        seen.add(kind)
        return (
            f"(?P<{kind}>{'|'.join(PLACEHOLDER_VALUES[kind])})"
            if is_new
            else f"(?P={kind})"
        )

    return re.compile(re.sub(r"<(\w+)>", placeholder_to_regex, template))


def test_query_matches_regex_reference_on_random_variants(spark, tmp_path):
    rng = random.Random(7)
    templates = [
        " ".join(
            f"{random_text(f'{n} {position}', 1)} <{kind}>"
            for position, kind in enumerate(kinds)
        )
        for n, kinds in enumerate(
            rng.sample([*PLACEHOLDER_VALUES] * 2, 6) for _ in range(12)
        )
    ]

    def fill_template(template, consistent):
        values = {
            kind: rng.sample(PLACEHOLDER_VALUES[kind], 2) for kind in PLACEHOLDER_VALUES
        }
        pick_value = (
            (lambda kind: values[kind][0])
            if consistent
            else (lambda kind: values[kind].pop())
        )
        return re.sub(r"<(\w+)>", lambda match: pick_value(match[1]), template)

    items = [fill_template(template, True) for template in templates[:8]]
    texts = [
        f"{random_text(n, 9)} {fill_template(rng.choice(templates), n % 3)}."
        for n in range(200)
    ]
    append_parquet_file(
        tmp_path, "documents", create_arrow_table(DOCS_SCHEMA, enumerate(texts))
    )
    append_parquet_file(
        tmp_path,
        "benchmark",
        create_arrow_table("item_id bigint, text string", enumerate(items)),
    )
    patterns = list(enumerate(map(template_pattern, templates[:8])))
    expected = [
        [n for n, pattern in patterns if pattern.search(text)] for text in texts
    ]
    assert 60 < sum(map(len, expected)) < 120
    actual = queries.benchmark_leaks(spark, str(tmp_path)).select("doc_id", "item_ids")
    assert_same_rows(actual, enumerate(expected))


def test_common_phrase_alone_creates_no_candidates_but_counts_towards_leaks(
    spark, monkeypatch
):
    short_prefix = random_text("short", 12)
    long_prefix = random_text("long", 13)
    items = [(n, f"{short_prefix} {random_text(n, 20)}") for n in range(200)]
    items += [(n, f"{long_prefix} {random_text(n, 20)}") for n in range(200, 220)]
    texts = [f"{short_prefix} {random_text(7, 1)}", items[8][1], long_prefix]
    texts += [f"{random_text(f'clean {n}', 5)} {short_prefix}" for n in range(200)]
    hit_counts = []
    original_alignments = decontamination._alignments

    def alignments_spy(hits):
        hit_counts.append(hits.count())
        return original_alignments(hits)

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    benchmark = create_df(spark, "item_id bigint, text string", items)
    leaks = decontamination.find_leaks(documents(spark, texts), benchmark)
    expected = [(0, 7, 13), (1, 8, 32), *((2, n, 13) for n in range(200, 220))]
    assert_same_rows(leaks.select("doc_id", "item_id", "matched_words"), expected)
    assert hit_counts == [sum(matched_words - 7 for _, _, matched_words in expected)]


def test_sample_data_leaks_match_substring_search(spark, tables):
    normalize_sql = "trim(regexp_replace(lower({}.text), '[^\\pL\\pN]+', ' ', 'g'))"
    expected = run_sql(
        tables,
        f"""SELECT doc_id, bool_or(contains(page, item))
        FROM (SELECT doc_id, {normalize_sql.format("documents")} AS page FROM documents),
            (SELECT {normalize_sql.format("benchmark")} AS item FROM benchmark)
        GROUP BY ALL""",
    )
    actual = queries.benchmark_leaks(spark, tables).select("doc_id", "contaminated")
    assert_same_rows(actual, expected)


def test_drop_contaminated_filters_by_text_regardless_of_id(spark, benchmark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, "clean"),
        (None, ORIGINAL_QUESTION),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs = add_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df, docs.filter("text IS NULL OR text = 'clean'"))


def test_empty_tables(spark, benchmark):
    flagged_df = decontamination.flag_documents(
        documents(spark, [ORIGINAL_QUESTION]), benchmark.filter("false")
    )
    assert collect_tuples(flagged_df) == [(0, False, [], 0.0, False, [])]
    assert decontamination.flag_documents(documents(spark, []), benchmark).count() == 0


def test_detects_variants_with_different_quantity_formats_and_pronouns(spark):
    pens_template = "Pens cost {1} each. {0} buys {2} pens and pays {3}. How much change does {0} get?"
    speed_template = "A train travels {} in {}. What is its average speed?"
    plums_template = "{0} has 9 plums. {1} gives 2 to {2} brother. How many plums does {3} have left?"
    items = [
        pens_template.format("Maria", "$3", 12, "$50"),
        speed_template.format("120 km", "2 hours"),
        plums_template.format("Ann", "She", "her", "she"),
        "What did she say to him?",
    ]
    cases = {
        pens_template.format("Li", "4 dollars", 7, "thirty-five dollars"): 0,
        pens_template.format("O'Brien", "$2", "a dozen", "$30"): 0,
        pens_template.format("Mrs. O’Neill", "50 cents", "half a dozen", "$5"): 0,
        speed_template.format("300km", "3h"): 1,
        speed_template.format("75.5 miles", "1 1/2 hours"): 1,
        speed_template.format("1,800 m", "two and a half minutes"): 1,
        plums_template.format("Bob", "He", "his", "he"): 2,
        "A train travels through the night in 2 hours. What is its name?": None,
        "And what did he say to her?": None,
    }
    benchmark = create_df(spark, "item_id bigint, text string", enumerate(items))
    leaks = decontamination.find_leaks(documents(spark, cases), benchmark)
    expected = [
        (n, item_id, 1.0, True)
        for n, item_id in enumerate(cases.values())
        if item_id is not None
    ]
    assert_same_rows(
        leaks.select("doc_id", "item_id", "coverage", "reparameterised"), expected
    )
