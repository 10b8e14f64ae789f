import pickle
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    add_conflicting_columns,
    documents,
    random_text,
)
from tests.support import assert_same_rows, create_df, settings, collect_tuples
from tidemill.llm import queries
from tidemill.llm.token_store import (
    TokenReader,
    encoding,
    fetch_tokens,
    load_tokenizer,
    reading,
    write_tokens,
    writing,
)
from tidemill.llm.token_store.perfect_hash import build_hash
from tidemill.workspace import stash


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.VOCABULARY)


def encoded(tokenizer, text, eos_id=1):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def payload(store_dir, dtype="<u2"):
    shards = sorted((store_dir / "shards").glob("*.bin"))
    return [token for shard in shards for token in np.fromfile(shard, dtype).tolist()]


@pytest.mark.parametrize("count", [0, 1, 2, 76, 77, 1000, 100_000])
def test_builds_minimal_perfect_hash(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    perfect_hash = build_hash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.blocks.nbytes * 8 <= 4 * count + 300
    assert build_hash(keys[::-1]).blocks.tobytes() == perfect_hash.blocks.tobytes()


@pytest.mark.parametrize("name", [queries.VOCABULARY, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    tokenizer = load_tokenizer(name)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0　́aΣİ'9.,😀\0", "'s", "  ", "<|endoftext|>"]
    fragments += [" word", "word", " Ärger", "ßŉſª", " Йод"]
    encoder = encoding.Encoder(tokenizer, 1)
    assert encoder._spelling is not None
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(200)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encoded(tokenizer, t) for t in texts
        ]


def test_stored_tokens_match_reference_tokenizer(spark, tables, tokenizer):
    rows = collect_tuples(
        pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
    )
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array(encoded(tokenizer, text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, tables), expected)


def test_key_lookup_uses_constant_number_of_reads(
    spark, tokenizer, tmp_path, monkeypatch
):
    rows = [(f"page/{n:05d}é", random_text(n, n % 7)) for n in range(5000)]
    docs, store_dir = (
        create_df(spark, "doc_id string, text string", rows[::-1]),
        tmp_path / "a b#%20",
    )
    manifest = write_tokens(
        docs, str(store_dir), tokenizer, 70_000, shard_tokens=999, part_keys=2000
    )
    assert manifest[:5] == ("<u4", 70_000, 3, 5000, 5000)
    expected = {key: encoded(tokenizer, text, 70_000) for key, text in rows}
    assert payload(store_dir, "<u4") == [
        token for ids in expected.values() for token in ids
    ]
    assert (
        max(shard.stat().st_size for shard in (store_dir / "shards").iterdir())
        < 4 * 1050
    )

    lookup_keys = [*random.Random(0).sample(sorted(expected), 2500), "page/5000", None]
    actual = fetch_tokens(
        create_df(spark, "doc_id string", zip(lookup_keys)), str(store_dir)
    )
    assert_same_rows(
        actual.select("doc_id", "ids"),
        [(key, expected.get(key)) for key in lookup_keys],
    )

    reader = TokenReader(store_dir)
    read_sizes = []
    read = reading._FileBackedArray.read
    monkeypatch.setattr(reading, "_SEEK_BYTES", 64)
    monkeypatch.setattr(
        reading._FileBackedArray,
        "read",
        lambda *args: read_sizes.append(args[2]) or read(*args),
    )
    for key in lookup_keys[:200]:
        read_sizes.clear()
        assert reader.get(key).tolist() == expected[key]
        assert read_sizes == [1] * 5 + [len(expected[key])]
    assert all(reader.get(f"other/{n}") is None for n in range(500))


def test_handles_edge_case_rows(spark, tokenizer, tmp_path):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (2, random_text(0, 60_000)),
        *[(3, "flood")] * 900,
    ]
    docs = add_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [(4, "one"), (4, "two"), *rows])
    ).repartition(4)
    manifest = write_tokens(docs, str(tmp_path), tokenizer, 1, part_keys=50)
    assert (manifest.documents, manifest.keys) == (906, 6)
    stored = payload(tmp_path)
    assert stored[:-4] == [
        token for _, text in rows for token in encoded(tokenizer, text)
    ]
    assert sorted([stored[-4:-2], stored[-2:]]) == [
        encoded(tokenizer, t) for t in ("one", "two")
    ]

    actual = fetch_tokens(docs, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.doc_id for row in actual] == [None, -5, 0, 2, 3, 4]
    assert [row.ids for row in actual[:5]] == [
        encoded(tokenizer, text) for _, text in rows[:5]
    ]
    assert all(row.ids == stored[row.start :][: row.n_tokens] for row in actual)
    assert actual[5].start == len(stored) - 4


def test_empty_store_has_no_matches_and_cannot_be_overwritten(
    spark, tokenizer, tmp_path
):
    assert write_tokens(documents(spark, []), str(tmp_path), tokenizer, 1).tokens == 0
    assert_same_rows(
        fetch_tokens(documents(spark, ["x"]), str(tmp_path)), [(0, None, None, None)]
    )
    assert fetch_tokens(documents(spark, []), str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["x"]), str(tmp_path), tokenizer, 1)


def test_empty_texts_store_only_eos_tokens(spark, tokenizer, tmp_path):
    write_tokens(documents(spark, [None, ""]), str(tmp_path), tokenizer, 1)
    assert payload(tmp_path) == [1, 1]


def test_task_retry_is_idempotent(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(writing, "stash", lambda *args: stash(*args) and stash(*args))
    texts = [random_text(n, 20) for n in range(30)]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            documents(spark, texts), str(tmp_path), tokenizer, 1, shard_tokens=500
        )
    assert payload(tmp_path) == [
        token for text in texts for token in encoded(tokenizer, text)
    ]


def test_broadcast_does_not_require_package_on_workers(spark, tokenizer):
    broadcast = encoding.WorkerEncoderCache(spark, tokenizer, 1)._shared
    assert b"tidemill" not in pickle.dumps(broadcast.value)


def test_rejects_tokenizer_with_tokens_spanning_whitespace(spark, tmp_path):
    tokenizer = load_tokenizer(queries.VOCABULARY)
    tokenizer.add_tokens(["new york"])
    with pytest.raises(ValueError, match="white space"):
        write_tokens(documents(spark, ["x"]), str(tmp_path), tokenizer, 1)
