"""Workers give memory back between steps."""

from __future__ import annotations

from shelfcast.llm.common import release_memory, worker_table


def resident_mb() -> int:
    with open("/proc/self/statm", encoding="ascii") as file:
        return int(file.read().split()[1]) * 4096 >> 20


def test_freed_memory_returns_to_the_system():
    release_memory()
    before = resident_mb()
    kept = []

    def make(_path):
        blocks = [bytes(2000) for _ in range(100_000)]
        kept.append(bytes(2000))  # lies above the others, so the heap cannot shrink from its end
        return blocks

    worker_table(make, "a table")
    assert resident_mb() > before + 150
    release_memory()
    assert resident_mb() < before + 50
