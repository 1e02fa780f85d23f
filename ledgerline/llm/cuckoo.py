"""Cuckoo index: short fingerprints of digests, each pointing at the stored digest it stands for."""

from __future__ import annotations

from array import array

SLOTS = 4  # fingerprints in one bucket
MOVES = 500  # displaced fingerprints before the table counts as full


class CuckooIndex:
    """Live digests (at least 16 bytes each) with lookup, insertion and deletion.

    A digest has two possible buckets. A lookup compares 16-bit fingerprints there; only on a hit
    does it compare the stored digest, so a false hit never gives a wrong answer. When an insertion
    finds no free slot, the table is built anew at twice the size from the stored digests.
    """

    def __init__(self, buckets: int = 64):
        self.digests: list[bytes | None] = []
        self._resize(buckets)

    def _resize(self, buckets: int) -> None:
        while True:
            self.mask = buckets - 1
            self.marks = array("H", bytes(2 * SLOTS * buckets))
            self.rows = array("q", bytes(8 * SLOTS * buckets))
            if all(self._place(d, row) for row, d in enumerate(self.digests) if d is not None):
                return
            buckets *= 2

    def _mark_and_bucket(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2], "little") or 1, int.from_bytes(digest[2:10], "little") & self.mask

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _free(self, bucket: int, mark: int, row: int) -> bool:
        for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
            if not self.marks[slot]:
                self.marks[slot], self.rows[slot] = mark, row
                return True
        return False

    def _place(self, digest: bytes, row: int) -> bool:
        mark, bucket = self._mark_and_bucket(digest)
        if self._free(bucket, mark, row) or self._free(self._other(bucket, mark), mark, row):
            return True
        for move in range(MOVES):
            slot = SLOTS * bucket + move % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            row, self.rows[slot] = self.rows[slot], row
            bucket = self._other(bucket, mark)
            if self._free(bucket, mark, row):
                return True
        return False

    def _slot(self, digest: bytes) -> int:
        mark, bucket = self._mark_and_bucket(digest)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(SLOTS * b, SLOTS * b + SLOTS):
                if self.marks[slot] == mark and self.digests[self.rows[slot]] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> int:
        """Number under which a live digest is stored, or -1."""
        slot = self._slot(digest)
        return self.rows[slot] if slot >= 0 else -1

    def insert(self, digest: bytes) -> int:
        """Store a digest that is not live; returns its number."""
        self.digests.append(digest)
        if not self._place(digest, len(self.digests) - 1):
            self._resize(2 * (self.mask + 1))
        return len(self.digests) - 1

    def delete(self, digest: bytes) -> int:
        """Forget a live digest; returns the number it had, or -1."""
        slot = self._slot(digest)
        if slot < 0:
            return -1
        row = self.rows[slot]
        self.marks[slot], self.digests[row] = 0, None
        return row
