import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import DOCS_SCHEMA, documents, random_text, words
from tests.support import assert_same_rows, create_df
from tidemill.llm.periodic_runs import find_runs
from tidemill.llm.periodic_runs.detection import find_text_runs
from tidemill.llm.periodic_runs.grammar import derive_grammar


def brute_force_runs(sequence, min_length):
    """Find maximal periodic runs by trying every period, keeping the smallest for each run."""
    ids = np.unique(np.array(sequence, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(ids) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(ids[:-period] == ids[period:], prepend=False, append=False)
        )
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, 2 * period):
                periods.setdefault((start, end - start + period), period)
    runs = [(start, length, period) for (start, length), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(sequence, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(sequence) if n not in dropped)


def assert_runs_match_reference(texts, min_length=12):
    actual = zip(
        *(column.to_pylist() for column in find_text_runs(pa.array(texts), min_length))
    )
    for text, (n_words, runs, collapsed_text) in zip(texts, actual, strict=True):
        expected = brute_force_runs(words(text), min_length)
        assert [tuple(run.values()) for run in runs] == expected, text
        assert (n_words, collapsed_text) == (
            len(words(text)),
            collapsed(words(text), expected),
        )


def random_nested_repeats(rng):
    """Generate random text over a small alphabet with tandem repeats that may be nested."""
    letters = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randint(0, 30))
    for _ in range(rng.randint(0, 4)):
        start = rng.randint(0, len(letters))
        repeated = letters[start : start + rng.randint(1, 25)] * 6
        letters[start:start] = repeated[: rng.randint(0, len(repeated))]
    return " ".join(letters)


@pytest.mark.parametrize("min_length", [0, 2, 5, 12, 31])
def test_nested_repeats_match_brute_force(min_length):
    rng = random.Random(min_length)
    assert_runs_match_reference(
        [random_nested_repeats(rng) for _ in range(400)], min_length
    )
    for _ in range(40):
        assert_runs_match_reference([random_nested_repeats(rng)], min_length)


def test_fibonacci_and_thue_morse_words_match_brute_force():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 2500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = [str(n.bit_count() % 2) for n in range(4096)]
    assert_runs_match_reference([" ".join(fibonacci[-1]), " ".join(thue_morse)])


def test_grammar_has_one_expansion_per_rule_and_compresses_repeats():
    ids = np.tile(np.random.default_rng(0).integers(0, 30, 100), 64)
    steps = list(derive_grammar(ids, np.zeros(len(ids), int)))
    for step in steps:
        expansions = {
            (rule, tuple(ids[start:end])) for rule, start, _, end in zip(*step)
        }
        assert len(expansions) == len(set(step.rule))
    assert (steps[-1].start.tolist(), steps[-1].end.tolist()) == ([0], [len(ids)])
    assert sum(len(set(step.rule)) for step in steps) < 130


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(1, 100_000)} {'é ' * 300_000}{(random_text(2, 20_000) + ' ') * 3}"
    texts = [None, "", " \n\t", "x " * 11, "x\r\n" * 12, "x\r\n" * 12, long_text]
    actual = find_runs(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.n_words for row in actual] == [0, 0, 0, 11, 12, 12, 460_000]
    assert [row.runs for row in actual[:6]] == [
        [],
        [],
        [],
        [],
        [(0, 12, 1)],
        [(0, 12, 1)],
    ]
    assert [row.collapsed for row in actual[:5]] == [
        "",
        "",
        "",
        " ".join("x" * 11),
        "x",
    ]
    assert actual[6].runs == [(100_000, 300_000, 1), (400_000, 60_000, 20_000)]
    assert (
        actual[6].collapsed == f"{random_text(1, 100_000)} é {random_text(2, 20_000)}"
    )

    assert_same_rows(
        find_runs(create_df(spark, DOCS_SCHEMA, [(None, "a")] * 2)),
        [(None, 1, [], "a")] * 2,
    )
    assert_same_rows(find_runs(documents(spark, [None])), [(0, 0, [], "")])
    assert find_runs(documents(spark, [])).isEmpty()
