"""Message passing for shuffling whole NumPy arrays between Spark groups.

One Spark row per token would take twenty times the size of the token id. Instead, a *message* is a single row
holding all values of one ``kind`` sent from a source group (``sender``) to a destination group (``address``).
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "kind string, address int, sender long, payload binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "address": pa.int32(),
        "sender": pa.int64(),
        "payload": pa.binary(),
    }
)
# The message kind for integer counters. They are serialized as text so ``sum_totals`` can aggregate them in Spark.
TOTALS_KIND = "totals"

# (kind, address, sender, values)
Message = tuple[str, int, int, tuple]
# The values received by one address, keyed by kind and then by sender in ascending order.
Inbox = dict[str, dict[int, tuple]]


def pack(messages: Iterable[Message]) -> pa.RecordBatch:
    """Serialize messages to rows. Integer arrays are compressed per byte plane, as high bytes are mostly zero."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_value(value: object) -> bytes | list[bytes]:
        if not (isinstance(value, np.ndarray) and value.dtype.kind in "iu"):
            return compress(pickle.dumps(value))
        downcast = _downcast_unsigned(value)
        return [
            compress((downcast >> 8 * plane).astype(np.uint8))
            for plane in range(downcast.itemsize)
        ]

    rows = []
    for kind, address, sender, values in messages:
        payload = (
            " ".join(map(str, values)).encode()
            if kind == TOTALS_KIND
            else pickle.dumps([*map(encode_value, values)])
        )
        rows.append(
            {"kind": kind, "address": address, "sender": sender, "payload": payload}
        )
    return pa.RecordBatch.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def deserialize_payloads(payloads: Iterable[bytes]) -> Iterator[tuple]:
    """Decode each payload into a tuple of values. Integer arrays are returned as int64."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_value(encoded: bytes | list[bytes]) -> object:
        if isinstance(encoded, bytes):
            return pickle.loads(decompress(encoded))
        planes = [np.frombuffer(decompress(plane), np.uint8) for plane in encoded]
        return reduce(
            lambda high, low: high << 8 | low,
            reversed(planes[:-1]),
            planes[-1].astype(np.int64),
        )

    return (tuple(map(decode_value, pickle.loads(payload))) for payload in payloads)


def filter_by_kind(messages: DataFrame, kind: str) -> DataFrame:
    return messages.filter(F.col("kind") == kind)


def sum_totals(messages: DataFrame, n_counters: int) -> list[int]:
    counters = F.split(F.col("payload").cast("string"), " ").cast("array<bigint>")
    totals = (
        filter_by_kind(messages, TOTALS_KIND)
        .agg(*(F.sum(counters[i]) for i in range(n_counters)))
        .first()
    )
    return [total or 0 for total in totals]


def partition_by_address(n_addresses: int, *message_dfs: DataFrame) -> DataFrame:
    """Give each address its own partition. Hash partitioning would skew tasks by colocating large groups."""
    return reduce(DataFrame.unionByName, message_dfs).repartitionById(
        max(n_addresses, 1), F.col("address")
    )


def process_messages(
    handler: Callable[[int, Inbox], pa.RecordBatch],
    *message_dfs: DataFrame,
    schema: str
) -> DataFrame:
    """Group messages by address, call ``handler`` on each address's inbox and return the resulting rows."""

    def process_group(group: pa.Table) -> pa.Table:
        inbox: Inbox = defaultdict(dict)
        kinds = group["kind"].to_pylist()
        senders = group["sender"].to_pylist()
        payloads = group["payload"]
        order = np.argsort(senders).tolist()
        for row, values in zip(
            order, deserialize_payloads(payloads[row].as_buffer() for row in order)
        ):
            inbox[kinds[row]][senders[row]] = values
        return pa.Table.from_batches([handler(group["address"][0].as_py(), inbox)])

    return (
        reduce(DataFrame.unionByName, message_dfs)
        .groupBy("address")
        .applyInArrow(process_group, schema)
    )


def relay_messages(
    handler: Callable[[int, Inbox], Iterable[Message]], *message_dfs: DataFrame
) -> DataFrame:
    """Run ``process_messages`` with a handler that emits new messages."""
    return process_messages(
        lambda address, inbox: pack(handler(address, inbox)),
        *message_dfs,
        schema=MESSAGE_SCHEMA
    )


def group_indices_by_address(addresses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct address in ascending order, paired with the indices at which it occurs."""
    order = np.argsort(_downcast_unsigned(addresses), kind="stable")
    unique_addresses, counts = np.unique(addresses, return_counts=True)
    return zip(unique_addresses.tolist(), np.split(order, np.cumsum(counts)))


def concat_payloads(values_by_sender: dict[int, tuple]) -> list[np.ndarray]:
    """Concatenate the corresponding arrays from all senders."""
    return [np.concatenate(arrays) for arrays in zip(*values_by_sender.values())]


def gather_responses(
    values_by_sender: dict[int, tuple], addresses: np.ndarray
) -> list[np.ndarray]:
    """Return responses in request order, for requests routed with ``group_indices_by_address(addresses)``."""
    inverse_order = np.empty(len(addresses), np.int64)
    inverse_order[np.argsort(_downcast_unsigned(addresses), kind="stable")] = np.arange(
        len(addresses)
    )
    return [values[inverse_order] for values in concat_payloads(values_by_sender)]


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast counts or ids to the smallest unsigned dtype that holds them. Values must be non-negative."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))
