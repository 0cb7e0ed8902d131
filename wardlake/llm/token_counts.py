"""Compute exact token counts without tokenizing, using a parallel prefix scan over state maps.

Spark splits each text into fixed-size chunks, even mid-word. A counting transducer independently
reduces each chunk to a small state transition map. Only these maps are shuffled, and a prefix scan
over a document's maps gives its cumulative token count.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length

from wardlake.llm.corpus import DOC_KEY_EXPR, TEXT
from wardlake.llm.transducer import StateMap, transducer_for
from wardlake.llm.words import slice_batches
from wardlake.workers import Batches, Columns, map_batches

T = TypeVar("T")

_TRANSDUCER_BATCH_BYTES = 1 << 23


def count_tokens(
    documents: DataFrame, model_path: str, chunk_chars: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens`` for each document.

    Counts match the SentencePiece model at ``model_path``, excluding BOS and EOS tokens. The model
    file is read only on the driver. ``prefix_tokens[i]`` is the count for the text truncated after
    chunk i, which can be used to fit a token budget. Null text is treated as empty and has no
    tokens. Rows are deduplicated by id and text; rows sharing only an id are counted separately.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    chunks_sql = f"IF(text = '', array(''), regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0))"
    chunks = documents.selectExpr(DOC_KEY_EXPR, TEXT).selectExpr(
        "doc.*", f"posexplode({chunks_sql}) AS (number, text)"
    )
    state_maps = map_batches(
        chunks.withColumn("size", octet_length("text")),
        partial(_compute_state_maps, model),
        "doc_id long, text_hash long, number int, size int, head string, tokens long,"
        " pending string",
    )
    maps_by_document = state_maps.groupBy("doc_id", "text_hash").agg(
        expr(
            "sort_array(collect_set(struct(number, size, head, tokens, pending))) AS maps"
        )
    )
    return map_batches(
        maps_by_document,
        partial(_prefix_scan_documents, model),
        "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<long>",
    )


def prefix_scan(items: list[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive scan in linear work and logarithmic depth (Ladner and Fischer, 1980).

    The ``combine`` calls within each level are independent of each other.
    """
    if len(items) < 2:
        return items
    prefixes = items.copy()
    prefixes[1::2] = prefix_scan(list(map(combine, items[0::2], items[1::2])), combine)
    prefixes[2::2] = map(combine, prefixes[1::2], items[2::2])
    return prefixes


def _compute_state_maps(model: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, _TRANSDUCER_BATCH_BYTES):
        is_first_chunk = batch["number"].to_numpy() == 0
        maps = transducer_for(model.value).state_maps(
            batch["text"].to_pylist(), is_first_chunk
        )
        metadata = batch.select(["doc_id", "text_hash", "number", "size"])
        yield *metadata.columns, *zip(*maps, strict=True)


def _prefix_scan_documents(model: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        transducer, sizes, counts = transducer_for(model.value), [], []
        for chunks in batch["maps"].to_numpy(zero_copy_only=False):
            maps = [
                StateMap(chunk["head"], chunk["tokens"], chunk["pending"])
                for chunk in chunks
            ]
            sizes.append(sum(chunk["size"] for chunk in chunks))
            counts.append(
                [
                    transducer.total(prefix)
                    for prefix in prefix_scan(maps, transducer.compose)
                ]
            )
        yield batch["doc_id"], sizes, [
            prefix_counts[-1] for prefix_counts in counts
        ], counts
