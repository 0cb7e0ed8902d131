"""Pack documents into training sequences that each follow the target source mixture.

Each source is a queue of documents in a seeded random order. Deficit round-robin scheduling gives
each queue its share of every window, splitting documents as needed, so only the final sequence is
short. Rounds are assigned to tasks in equal-sized spans. Each task starts from the deficits at the
end of the previous span, so the result matches a sequential run regardless of partitioning. Even a
skewed source with a third of the corpus is distributed across all tasks.

Texts are tokenized once. Scheduling uses only token counts, and token ids are shuffled once.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from wardlake.llm.corpus import TEXT, stored
from wardlake.llm.mixture import Mixture, QueuedDocument
from wardlake.llm.token_ids import encoder_for, max_token_id
from wardlake.llm.words import (
    to_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slice_batches,
)
from wardlake.workers import Batches, Columns, map_batches, map_groups

_ENCODE_BATCH_BYTES = 6 * 1024 * 1024
# Each queue's cumulative token count is computed over 2 ** 16 sort key ranges (lanes).
_LANE_BITS = 16


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and source mixture settings.

    ``targets`` maps sources to weights; unlisted sources share one queue with ``other_weight``.
    Without targets, each source gets its own queue, weighted by token count. In that case,
    ``max_queues`` optionally limits dedicated queues to the largest sources, and the rest share
    one. A null source always goes to the shared queue.
    """

    end_id: int
    window: int = 2048
    targets: Mapping[str, float] | None = None
    other_weight: float = 1.0
    max_queues: int | None = None
    seed: int = 0
    rounds_per_task: int = 256

    def __post_init__(self) -> None:
        weights = (self.targets or {}).values()
        if min(self.window, self.rounds_per_task, self.other_weight, *weights) <= 0:
            raise ValueError(
                "The window, the rounds per task and all weights must be positive"
            )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, settings: PackingSettings
) -> DataFrame:
    """Pack documents (``doc_id``, ``source``, ``text``) into sequences, one row per document piece.

    Returns ``doc_id``, ``source``, ``doc_tokens``, the piece's ``start`` in its document, its
    ``length``, ``sequence_id``, ``offset`` and ``ids`` (little-endian unsigned 32-bit). The end
    token is appended to every document, so a null or empty text yields one token. Document ids may
    be null or duplicated; every row is packed, including duplicates. The tokenizer file is read
    only on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = np.dtype(
        "<u2" if max(max_token_id(tokenizer_json), settings.end_id) < 1 << 16 else "<u4"
    )
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(source) AS source", TEXT
    )
    encoded = stored(
        map_batches(
            texts.withColumn("lot", xxhash64(lit(settings.seed), *texts.columns)),
            partial(_encode_batches, tokenizer, settings.end_id, id_type),
            "doc_id long, source string, lot long, doc_tokens long, ids binary",
        ).withColumn("row", monotonically_increasing_id())
    )
    assigned, mixture = _assign_queues(encoded, settings)
    queued = _with_token_offsets(assigned.select("row", "lot", "doc_tokens", "queue"))
    spans = map_batches(
        queued,
        partial(_assign_spans, mixture, settings.rounds_per_task),
        "row long, queue long, ahead long, doc_tokens long, first long, last long",
    ).withColumn("span", expr("explode(sequence(first, last))"))
    schedule = map_groups(
        spans,
        "span",
        partial(_schedule_span, mixture, settings.rounds_per_task),
        "row long, start long, taken long, lengths array<long>, positions array<long>",
    )
    id_bytes = id_type.itemsize
    token_slices = encoded.join(stored(schedule), "row").withColumn(
        "ids",
        expr(f"substring(ids, int(start * {id_bytes}) + 1, int(taken * {id_bytes}))"),
    )
    return map_batches(
        token_slices,
        partial(_split_into_pieces, id_type, settings.window),
        "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long,"
        " offset long, ids binary",
    )


def _encode_batches(
    tokenizer: Broadcast, end_id: int, id_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = encoder_for(tokenizer.value).encode(batch["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        counts = np.diff(offsets) + 1
        metadata = batch.select(["doc_id", "source", "lot"])
        yield *metadata.columns, counts, to_binary_column(
            ids, lengths_to_offsets(counts)
        )


def _assign_queues(
    encoded: DataFrame, settings: PackingSettings
) -> tuple[DataFrame, Mixture]:
    """Return the documents with a ``queue`` column (0 is the shared queue) and the mixture."""
    by_source = encoded.groupBy("source").agg(expr("sum(doc_tokens) AS size")).dropna()
    if settings.targets is not None:
        by_source = by_source.filter(col("source").isin(*settings.targets))
    elif settings.max_queues is not None:
        by_source = by_source.orderBy(desc("size"), "source").limit(settings.max_queues)
    source_sizes = dict(sorted(by_source.collect()))
    total_tokens = encoded.selectExpr("coalesce(sum(doc_tokens), 0)").first()[0]
    weights = sizes = [
        total_tokens - sum(source_sizes.values()),
        *source_sizes.values(),
    ]
    if settings.targets is not None:
        weights = [
            settings.other_weight,
            *(settings.targets[source] for source in source_sizes),
        ]
    queue_lookup = encoded.sparkSession.createDataFrame(
        pa.table(
            {
                "source": pa.array(list(source_sizes), pa.string()),
                "queue": np.arange(len(source_sizes)) + 1,
            }
        )
    )
    assigned = encoded.join(broadcast(queue_lookup), "source", "left").fillna(
        0, "queue"
    )
    return assigned, Mixture(sizes, weights, settings.window)


def _with_token_offsets(queued: DataFrame) -> DataFrame:
    """Add each document's token offset in its queue (``ahead``), avoiding a single-task sort."""
    bucketed = queued.withColumn("lane", shiftright("lot", 64 - _LANE_BITS))
    bucket_totals = (
        bucketed.groupBy("queue", "lane")
        .agg(expr("sum(doc_tokens) AS size"))
        .withColumn(
            "lane_end", F.sum("size").over(Window.partitionBy("queue").orderBy("lane"))
        )
    )
    running_sum_sql = (
        "sum(doc_tokens) OVER (PARTITION BY queue, lane ORDER BY lot, row)"
    )
    return bucketed.join(bucket_totals, ["queue", "lane"]).selectExpr(
        "row",
        "queue",
        f"lane_end - size + {running_sum_sql} - doc_tokens AS ahead",
        "doc_tokens",
    )


def _assign_spans(mixture: Mixture, rounds: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        docs = list(zip(*batch.drop_columns("row").to_pydict().values(), strict=True))
        first_spans = [
            mixture.round_of(queue, offset) // rounds for queue, offset, _ in docs
        ]
        last_spans = [
            mixture.round_of(queue, offset + n - 1) // rounds
            for queue, offset, n in docs
        ]
        yield *batch.columns, first_spans, last_spans


def _schedule_span(mixture: Mixture, rounds: int, span: pa.Table) -> Iterator[tuple]:
    first_round = span["span"][0].as_py() * rounds
    consumed_tokens, _ = mixture.state_before(first_round)
    queues = [deque() for _ in consumed_tokens]
    documents = []
    for entry in span.sort_by("ahead").to_pylist():
        start = max(0, consumed_tokens[entry["queue"]] - entry["ahead"])
        document = QueuedDocument(entry["doc_tokens"] - start)
        queues[entry["queue"]].append(document)
        documents.append((entry["row"], start, document))
    mixture.serve(queues, range(first_round, first_round + rounds))
    for row_id, start, document in documents:
        yield row_id, start, sum(document.lengths), document.lengths, document.positions


def _split_into_pieces(
    id_type: np.dtype, window: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, 1 << 21, "ids"):
        lengths = batch["lengths"].flatten().to_numpy()
        positions = batch["positions"].flatten().to_numpy()
        rows = np.repeat(
            np.arange(batch.num_rows), batch["lengths"].value_lengths().to_numpy()
        )
        data, byte_offsets = get_bytes_and_offsets(batch["ids"])
        offsets = lengths_to_offsets(lengths)
        shifts = batch["start"].to_numpy() - byte_offsets[:-1] // id_type.itemsize
        yield (
            *batch.select(["doc_id", "source", "doc_tokens"]).take(rows).columns,
            offsets[:-1] + shifts[rows],
            lengths,
            *np.divmod(positions, window),
            to_binary_column(data.view(id_type).astype("<u4"), offsets),
        )
