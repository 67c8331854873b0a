"""Signatures whose agreement estimates the weighted Jaccard similarity of two bags (multisets).

The weight axis is cut at 1, 2, 4, 8 and so on. For every element and every stretch of the axis up to its count, a
Poisson process whose rate is the stretch's length throws points: each has a time, a register and a level. A point
counts if its level is not above the element's weight, and a register keeps its earliest time. The points depend only
on the element and the stretch, so equal parts of two bags leave equal times. A process stops once it has passed the
latest time still held by a register of its bag, and a heavy element needs few processes, not one for each unit.
"""

from __future__ import annotations

import numpy as np

from tablelens.llm.shingles import mix

STEP = np.uint64(0xD1B54A32D192ED03)


def bags(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, element, weight) of the different hashes of each text, in order."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return owner[first], hashes[first], np.diff(first, append=len(hashes))


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """One row of register times for each text; infinite for an empty bag."""
    times = np.full(texts * registers, np.inf)
    stretches = np.ceil(np.log2(weight)).astype(np.int64) + 1
    stretch = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    owner, weight, element = (np.repeat(x, stretches) for x in (owner, weight, element))
    width = np.where(stretch == 0, 1, 1 << np.maximum(stretch - 1, 0))
    base = np.where(stretch == 0, 0, width)
    state, at = mix(element + stretch.astype(np.uint64) * STEP), np.zeros(len(owner))
    while len(owner):
        state = state + STEP
        a = mix(state)
        at = at - np.log(((a >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        b = mix(a ^ STEP)
        register = ((b >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        level = base + ((b & np.uint64(0xFFFFFFFF)).astype(np.int64) * width >> 32) + 1
        counted = level <= weight
        np.minimum.at(times, owner[counted] * registers + register[counted], at[counted])
        goes_on = at < times.reshape(texts, registers).max(axis=1)[owner]
        owner, weight, width, base, state, at = (x[goes_on] for x in (owner, weight, width, base, state, at))
    return times.reshape(texts, registers)
