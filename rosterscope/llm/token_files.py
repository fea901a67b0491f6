"""Token ids of a text collection in files that give access to any token.

``write_token_files`` orders the documents, encodes them and writes segments of about a
million ids, each a row with the documents' ids and lengths and the token ids as a
directly addressable code (see ``id_codes``).  Spark's Parquet writer carries the
segments, so they reach any store Spark can write to and a lost task is simply redone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.llm.id_codes import IdCode, encode_ids
from rosterscope.llm.running import running_totals
from rosterscope.llm.tokens import ID_BYTES, ID_TYPE, encoder

SEGMENT_IDS = 1 << 20
FILE_SCHEMA = ("part long, segment long, n_ids long, doc_ids array<long>, "
               "doc_lengths array<long>, code binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the ids to ``path`` in order of ``key``.

    A null text is empty.  Null keys come first and rows of equal keys are ordered by
    their texts' hash, so large groups of either still spread over many tasks.  Other
    columns are ignored; an empty table gives files without segments.
    """
    schema = pa.schema([("part", pa.int64()), ("segment", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                        ("code", pa.binary())])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=ID_TYPE).tobytes()
        keys, ids, waiting = [], [], 0

        def segment() -> pa.RecordBatch:
            whole = np.frombuffer(b"".join(ids), dtype=ID_TYPE)
            row = [part, number, len(whole), keys, [len(x) // ID_BYTES for x in ids],
                   encode_ids(whole)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], kind) for v, kind in zip(row, schema.types)], schema=schema)

        for batch in batches:
            doc_keys, texts = (c.to_pylist() for c in batch.columns)
            for doc, found in zip(doc_keys, encoder(tokenizer).encode([t or "" for t in texts])):
                keys.append(doc)
                ids.append(found + end)
                waiting += len(ids[-1]) // ID_BYTES
                if waiting >= SEGMENT_IDS:
                    yield segment()
                    keys, ids, waiting, number = [], [], 0, number + 1
        if ids:
            yield segment()

    order = [F.col("_key"), F.xxhash64("_text")]
    rows = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(segments, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian
    unsigned 32-bit numbers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    starts = running_totals(files.select("part", "segment", "n_ids"), [], F.col("part"),
                            ["segment"], {"first_id": F.col("n_ids")})
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                first, docs, lengths, code = (c[i] for c in batch.columns)
                n = lengths.values.to_numpy()
                ends, ids = np.cumsum(n), IdCode(code.as_buffer())
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(first.as_py() + ends - n), pa.array(n),
                     pa.array([ids.slice(b - a, b).tobytes() for a, b in
                               zip(n.tolist(), ends.tolist())], pa.binary())], schema=schema)

    return (files.join(starts.select("part", "segment", "first_id"), ["part", "segment"])
            .select("first_id", "doc_ids", "doc_lengths", "code")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
