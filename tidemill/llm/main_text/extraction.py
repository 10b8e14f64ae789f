"""Train a CRF block classifier on labelled pages and apply it to a DataFrame of pages."""

from collections.abc import Iterator
from enum import IntEnum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.corpus import sanitize_utf8
from tidemill.llm.main_text.blocks import Block, parse_leaf_blocks
from tidemill.llm.main_text.crf import LinearChainCRF, fit_crf
from tidemill.llm.main_text.features import block_features

_CHUNK_BYTES = 2**20


class BlockState(IntEnum):
    """A block's position relative to the main text.

    These states let the CRF learn that an article is a single span with few interruptions.
    """

    BEFORE = 0
    MAIN = 1
    INTERRUPTION = 2
    AFTER = 3


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = 2000,
    max_page_blocks: int = 500,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit the block classifier on pages with ``html`` and ``main_text`` (one block per line).

    To bound the training set, up to ``max_pages`` pages are sampled by hash from those with at most
    ``max_page_blocks`` blocks. Pages with no blocks or a null label are excluded.
    """
    non_null_df = labelled_df.select("html", "main_text").dropna()
    features_df = non_null_df.withColumn(
        "draw", F.xxhash64("html", "main_text")
    ).mapInArrow(
        _featurize_pages, "draw long, features array<array<string>>, states array<long>"
    )
    eligible_df = features_df.where(F.size("states").between(1, max_page_blocks))
    sample = eligible_df.orderBy("draw").limit(max_pages).toArrow()
    if not len(sample):
        raise ValueError("Training needs at least one labelled page with text.")
    features, states = (sample[name].to_pandas() for name in ("features", "states"))
    return fit_crf(features, states, len(BlockState), l2_penalty)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, ``n_blocks`` and ``n_kept``. Blocks
    labelled as main text are joined with single spaces. Null or empty ``html`` produces empty
    text, and malformed markup is parsed on a best-effort basis. Duplicate rows are preserved and
    pages are never truncated. Ties between states resolve to the earlier :class:`BlockState`.
    Empty input returns no rows, and extra columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches, "html", _CHUNK_BYTES):
            parsed_pages = [
                parse_leaf_blocks(page) for page in chunk["html"].to_pylist()
            ]
            predicted_states = model.decode(
                [block_features(blocks) for blocks in parsed_pages]
            )
            main_block_texts = [
                [blocks[i].text for i in (states == BlockState.MAIN).nonzero()[0]]
                for blocks, states in zip(parsed_pages, predicted_states, strict=True)
            ]
            yield (
                chunk.drop_columns("html")
                .append_column(
                    "text", pa.array(map(" ".join, main_block_texts), pa.string())
                )
                .append_column("n_blocks", pa.array(map(len, parsed_pages), pa.int64()))
                .append_column(
                    "n_kept", pa.array(map(len, main_block_texts), pa.int64())
                )
            )

    sanitized_df = pages.select("page_id", "url", sanitize_utf8("html").alias("html"))
    schema = f"{sanitized_df.drop('html').schema.toDDL()}, text string, n_blocks long, n_kept long"
    n_chars = F.length("text").cast("long").alias("n_chars")
    return sanitized_df.mapInArrow(extract_partition, schema).select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept"
    )


def _featurize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_by_bytes(batches, "html", _CHUNK_BYTES):
        parsed_pages = [parse_leaf_blocks(page) for page in chunk["html"].to_pylist()]
        features = pa.array(
            map(block_features, parsed_pages), pa.list_(pa.list_(pa.string()))
        )
        states = pa.array(
            map(_label_blocks, parsed_pages, chunk["main_text"].to_pylist()),
            pa.list_(pa.int64()),
        )
        yield pa.record_batch(
            [chunk["draw"], features, states], ["draw", "features", "states"]
        )


def _label_blocks(blocks: list[Block], main_text: str) -> list[int]:
    main_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    main_indices = {i for i, block in enumerate(blocks) if block.text in main_lines}
    first = min(main_indices, default=len(blocks))
    last = max(main_indices, default=len(blocks))

    def get_state(i: int) -> BlockState:
        if i in main_indices:
            return BlockState.MAIN
        return (
            BlockState.BEFORE
            if i < first
            else BlockState.AFTER if i > last else BlockState.INTERRUPTION
        )

    return [get_state(i).value for i in range(len(blocks))]
