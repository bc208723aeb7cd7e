"""Corpus-wide aggregation over high-cardinality keys (about one key per word in the corpus).

One row per window or n-gram would shuffle several times the corpus size, and hot keys would cause skew. Instead,
documents are grouped into bundles of a few megabytes. Each bundle emits each of its keys once, in packed arrays
partitioned by key into as many buckets as there are bundles. Each bucket reduces the values and responds only for
the few relevant keys, and the responses are cogrouped with the bundles. A key found in a third of all documents
therefore costs one record per bundle. Duplicate texts are distributed across bundles by document id.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.llm.frames import select_with_doc_key, doc_key_columns
from morrowatt.llm.hashing import raw_bytes
from morrowatt.llm.ragged import Ragged, group_by

BUNDLE_BYTES = 6 << 20
_MIN_BUNDLE_BYTES = 1 << 18
_ROW_BYTES = 32
_MESSAGE_SCHEMA = "receiver int, sender int, records binary"


class KeyedRequest(NamedTuple):
    """The keys and values emitted by a bundle, with each key's target bucket."""

    keys: np.ndarray
    values: np.ndarray
    buckets: np.ndarray


class KeyedResponse(NamedTuple):
    """The keys and response values returned to a bundle."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return a boolean match mask and the values of the matched keys."""
        indices = pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        return indices >= 0, self.values[indices[indices >= 0]]


class PackedResponses(NamedTuple):
    """Packed response messages addressed to bundles, and the dtype of their records."""

    parcels: DataFrame
    record: np.dtype


def compute_fingerprints(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce hashes to a bucket id plus 32 bits, for aggregations where a collision only affects performance.

    Bucket size does not grow with the corpus, so neither does the collision rate.
    """
    return hashes % np.uint64(n_buckets << 32)


def build_fingerprint_request(keys: np.ndarray, values: np.ndarray) -> KeyedRequest:
    return KeyedRequest(keys, values, keys >> 32)


class Bundles:
    """Documents hash-partitioned into ``count`` bundles of at most roughly ``bundle_bytes`` each.

    Each row has the document key, ``text``, ``n_rows`` and the passthrough columns in ``carry``. Rows with the same
    id and text hash to the same bundle. If such duplicates would overflow a bundle, ``collapsed`` is set and all
    rows are deduplicated, with their counts in ``n_rows`` and the ``carry`` columns dropped.
    """

    def __init__(
        self,
        docs: DataFrame,
        bundle_bytes: int = BUNDLE_BYTES,
        carry: Sequence[Column] = (),
    ):
        df = select_with_doc_key(docs, F.col("text").cast("string"), *carry)
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        doc_sizes = df.groupBy(*doc_key_columns()).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        total_bytes, distinct_bytes, max_duplicate_bytes = doc_sizes.agg(
            F.sum("all"), F.sum("one"), F.max(F.col("all") - F.col("one"))
        ).first()
        self.collapsed = (max_duplicate_bytes or 0) > bundle_bytes
        if self.collapsed:
            df = df.groupBy(*doc_key_columns(), "text").agg(
                F.count("*").alias("n_rows")
            )
            total_bytes = distinct_bytes
        else:
            df = df.withColumn("n_rows", F.lit(1).cast("long"))
            total_bytes = total_bytes or 1

        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.count = max(
            math.ceil(total_bytes / bundle_bytes),
            min(n_partitions, total_bytes // _MIN_BUNDLE_BYTES),
        )
        df = df.withColumn(
            "bundle",
            F.pmod(F.xxhash64(*doc_key_columns()), F.lit(self.count)).cast("int"),
        )
        self.schema = df.schema
        self._groups = df.groupBy("bundle")

    def poll(
        self,
        map_fn: Callable[..., KeyedRequest],
        reduce_fn: Callable[[Ragged], tuple[np.ndarray, np.ndarray]],
        key_type: type,
        value_type: type,
        after: PackedResponses | None = None,
    ) -> PackedResponses:
        """Run one map-reduce round, aggregating the values emitted by the bundles by key.

        ``map_fn`` takes a bundle's rows and, if ``after`` is given, its responses from that round. ``reduce_fn``
        takes one row of emitted values per key, and returns a response per value and a mask of which to send.
        """
        record_dtype = np.dtype([("key", key_type), ("value", value_type)])

        def map_bundle(
            batch: pa.RecordBatch, *prior_responses: KeyedResponse
        ) -> pa.Table:
            keys, values, buckets = map_fn(batch, *prior_responses)
            records = np.empty(len(keys), record_dtype)
            records["key"], records["value"] = keys - (buckets << 32), values
            return _pack_messages(batch["bundle"][0].as_py(), buckets, records)

        def reduce_bucket(messages: pa.Table) -> pa.Table:
            senders, records = _unpack_messages(messages, record_dtype)
            _, indices_by_key = group_by(records["key"], np.arange(len(records)))
            response_values, send_mask = reduce_fn(
                Ragged(records["value"][indices_by_key.values], indices_by_key.offsets)
            )
            responses = records[indices_by_key.values[send_mask]]
            responses["value"] = response_values[send_mask]
            return _pack_messages(
                messages["receiver"][0].as_py(),
                senders[indices_by_key.values[send_mask]],
                responses,
            )

        if after is None:
            requests = self._groups.applyInArrow(
                lambda table: map_bundle(_to_record_batch(table)), _MESSAGE_SCHEMA
            )
        else:
            requests = self.apply(map_bundle, after, _MESSAGE_SCHEMA)
        return PackedResponses(
            requests.groupBy("receiver").applyInArrow(reduce_bucket, _MESSAGE_SCHEMA),
            record_dtype,
        )

    def apply(
        self,
        func: Callable[[pa.RecordBatch, KeyedResponse], pa.Table],
        responses: PackedResponses,
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each bundle with its ``responses`` and apply ``func`` to produce rows matching ``schema``."""
        record_dtype = responses.record

        def process_bundle(table: pa.Table, messages: pa.Table) -> pa.Table:
            buckets, records = _unpack_messages(messages, record_dtype)
            return func(
                _to_record_batch(table),
                KeyedResponse(records["key"] + (buckets << 32), records["value"]),
            )

        return self._groups.cogroup(responses.parcels.groupBy("receiver")).applyInArrow(
            process_bundle, schema
        )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _pack_messages(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    receivers, grouped_records = group_by(receivers.astype(np.int32), records)
    buffers = [
        None,
        pa.py_buffer(grouped_records.offsets * records.itemsize),
        pa.py_buffer(grouped_records.values.tobytes()),
    ]
    payloads = pa.Array.from_buffers(
        pa.large_binary(), len(grouped_records), buffers
    ).cast(pa.binary())
    return pa.table(
        {
            "receiver": receivers,
            "sender": np.full_like(receivers, sender),
            "records": payloads,
        }
    )


def _unpack_messages(
    messages: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    payloads = raw_bytes(messages["records"].combine_chunks())
    senders = messages["sender"].to_numpy().astype(np.uint64)
    return senders.repeat(
        payloads.sizes // record_dtype.itemsize
    ), payloads.values.view(record_dtype)
