"""A set of 64-bit hashes stored as a table of cuckoo filters, one row per shard (Fan et al., 2014).

Each hash is stored as a 15-bit fingerprint in one of two buckets. Either bucket can be derived from the other
and the fingerprint, which allows relocation and deletion. Lookups have no false negatives and a false positive
rate of about 1 in 5,000. Lookups are column expressions; updates run as one task per shard.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, ShortType, StructType

FILTER_SCHEMA = (
    StructType().add("shard", IntegerType()).add("slots", ArrayType(ShortType()))
)

_BUCKET_SLOTS = 4
_NUM_FINGERPRINTS = 32767
_EMPTY_SLOT = 0
_HASH_MULTIPLIER = 2654435761
_INITIAL_LOAD_FACTOR = 0.6
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Cuckoo filter for a single shard. Only previously inserted hashes may be deleted, and only once."""

    def __init__(self, slots: list[int]) -> None:
        self.slots = slots
        self._buckets = len(slots) // _BUCKET_SLOTS
        self._random = random.Random(0)

    @classmethod
    def holding(cls, hashes: Sequence[int]) -> CuckooFilter:
        """Build a filter containing ``hashes``, with capacity for about 50% more."""
        num_buckets = math.ceil(
            (len(hashes) + 1) / _BUCKET_SLOTS / _INITIAL_LOAD_FACTOR
        )
        while not all(
            map(
                (
                    cuckoo_filter := cls([_EMPTY_SLOT] * num_buckets * _BUCKET_SLOTS)
                ).insert,
                hashes,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    def insert(self, hash_value: int) -> bool:
        """Insert a hash. Return False if the filter is full; it has then lost a fingerprint and must be rebuilt."""
        fingerprint, bucket = self._locate(hash_value)
        if self._swap(bucket, _EMPTY_SLOT, fingerprint):
            return True
        for _ in range(_MAX_EVICTIONS):
            bucket = self._other_bucket(bucket, fingerprint)
            if self._swap(bucket, _EMPTY_SLOT, fingerprint):
                return True
            victim_slot = bucket * _BUCKET_SLOTS + self._random.randrange(_BUCKET_SLOTS)
            fingerprint, self.slots[victim_slot] = self.slots[victim_slot], fingerprint
        return False

    def delete(self, hash_value: int) -> None:
        fingerprint, bucket = self._locate(hash_value)
        if not any(
            self._swap(index, fingerprint, _EMPTY_SLOT)
            for index in (bucket, self._other_bucket(bucket, fingerprint))
        ):
            raise KeyError(f"{hash_value} is not in the filter")

    def _locate(self, hash_value: int) -> tuple[int, int]:
        return hash_value % _NUM_FINGERPRINTS + 1, (hash_value >> 32) % self._buckets

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        return (fingerprint * _HASH_MULTIPLIER - bucket) % self._buckets

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * _BUCKET_SLOTS, (bucket + 1) * _BUCKET_SLOTS):
            if self.slots[slot] == old:
                self.slots[slot] = new
                return True
        return False


def may_contain(slots: Column, hash_value: Column) -> Column:
    """Check whether the filter stored in ``slots`` contains the fingerprint of ``hash_value``."""
    num_buckets = (F.size(slots) / _BUCKET_SLOTS).cast("bigint")
    fingerprint = F.pmod(hash_value, F.lit(_NUM_FINGERPRINTS)) + 1
    primary = F.pmod(F.shiftright(hash_value, 32), num_buckets)
    alternate = F.pmod(fingerprint * _HASH_MULTIPLIER - primary, num_buckets)
    slot_indices = (
        bucket * _BUCKET_SLOTS + slot
        for bucket in (primary, alternate)
        for slot in range(_BUCKET_SLOTS)
    )
    return fingerprint.isin(
        *(F.get(slots, index.cast("int")) for index in slot_indices)
    )


def update_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` (shard, hash, inserted) to the filters. A shard that overflows is returned with null slots."""

    def update_shard(
        key: tuple[pa.Scalar], existing: pa.Table, shard_changes: pa.Table
    ) -> pa.Table:
        sorted_changes = shard_changes.sort_by("hash")
        insertions = sorted_changes.filter(pc.field("inserted"))["hash"].to_pylist()
        if existing.num_rows:
            cuckoo_filter = CuckooFilter(
                existing["slots"][0].values.to_numpy().tolist()
            )
            for hash_value in sorted_changes.filter(~pc.field("inserted"))[
                "hash"
            ].to_pylist():
                cuckoo_filter.delete(hash_value)
            slots = (
                cuckoo_filter.slots
                if all(map(cuckoo_filter.insert, insertions))
                else None
            )
        else:
            slots = CuckooFilter.holding(insertions).slots
        return pa.table(
            {
                "shard": pa.array(key, pa.int32()),
                "slots": pa.array([slots], pa.list_(pa.int16())),
            }
        )

    return (
        filters.groupBy("shard")
        .cogroup(changes.groupBy("shard"))
        .applyInArrow(update_shard, FILTER_SCHEMA)
    )
