"""Sparse weighted signatures of word shingles by throwing darts.

Every element of a set owns a region as wide as its weight.  Darts fall on
all regions at the same rate, at places and times that depend on the element
alone; each belongs to one coordinate of the signature.  The earliest dart of
a coordinate is its value, so two sets agree there as often as their weights
overlap (their weighted Jaccard similarity).  Only about k log k darts per
set need to be looked at, however many elements it has.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash

from frostguard.llm.pretokens import split_batch

#: Words in a shingle.
WORDS = 5
#: Bands, and signature coordinates that must all agree in one.
BANDS, ROWS = 30, 5
#: Bits of a shingle's hash; the rest of a 64-bit key holds its text's number.
SHINGLE_BITS = 44
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The distinct shingles of each text, as text number, hash and count, and a digest of its words.

    Words are runs of letters or digits in lower case.  A text of fewer than
    five words has one shingle, of all its words; one without words has none.
    """
    cut = split_batch([t.lower() for t in texts])
    plain = [w.strip() for w in cut.words]
    is_word = np.fromiter((w[:1].isalnum() or w[1:2].isalnum() for w in plain), bool, len(plain))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, plain), np.uint64, len(plain))
    keep = is_word[cut.numbers]
    reach = np.concatenate([[0], np.cumsum(keep)])[cut.bounds]
    words, lengths = hashes[cut.numbers[keep]], np.diff(reach)
    digests = [xxhash.xxh3_128_digest(words[a:b].tobytes()) for a, b in zip(reach[:-1].tolist(), reach[1:].tolist(), strict=True)]
    # Room after every text keeps shingles from running into the next one.
    room = np.arange(len(texts)).repeat(lengths) * (WORDS - 1)
    spread = np.zeros(len(words) + len(texts) * (WORDS - 1) + WORDS, np.uint64)
    place = np.arange(len(words)) + room
    spread[place] = words
    many = np.where(lengths > 0, np.maximum(1, lengths - WORDS + 1), 0)
    owner = np.arange(len(texts)).repeat(many)
    start = (reach[:-1] + np.arange(len(texts)) * (WORDS - 1))[owner] + np.arange(len(owner)) - (np.cumsum(many) - many)[owner]
    mixed = np.zeros(len(start), np.uint64)
    for j in range(WORDS):
        mixed += spread[start + j] * _ODD[j]
    named = (owner.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (_mix(mixed) >> np.uint64(64 - SHINGLE_BITS))
    key, count = np.unique(named, return_counts=True)
    return (key >> np.uint64(SHINGLE_BITS)).astype(np.int64), key & np.uint64((1 << SHINGLE_BITS) - 1), count, digests


def single_elements(owner: np.ndarray, element: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted sets as plain ones: the second, third, ... occurrence of an element is an element of its own.

    The plain sets overlap exactly as the weights do.
    """
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    single = np.repeat(element, count)
    again = turn > 0
    single[again] = _mix(single[again] + turn[again].astype(np.uint64) * _ODD[3])
    return np.repeat(owner, count), single


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of ``sets`` weighted sets, one row each; sets without elements keep the largest value."""
    none = np.uint64(2**64 - 1)
    out = np.full((sets, size), none, np.uint64)
    total = np.bincount(owner, weight, sets)
    until = np.where(total > 0, size * (math.log(size) + 4) / np.maximum(total, 1e-300), 0)
    open_ = total > 0
    while open_.any():
        _throw(out, owner, element, weight, np.where(open_, until, 0))
        # Rarely a coordinate stays without a dart: look twice as far for those sets.
        open_ &= (out == none).any(1)
        until *= 2
    return out


def _throw(out: np.ndarray, owner: np.ndarray, element: np.ndarray, weight: np.ndarray, until: np.ndarray) -> None:
    """Let every dart that falls before its set's time limit count for its coordinate."""
    flat, size = out.reshape(-1), np.uint64(out.shape[1])
    low, high, zone = 0.0, 1.0, 0
    while True:
        live = np.flatnonzero((weight > low) & (until[owner] > 0))
        if not live.size:
            return
        # Darts reach this part of the regions one after another, at a rate of its width.
        time, limit, turn = np.zeros(len(live)), until[owner[live]], 0
        seed = _mix(element[live] + np.uint64(zone + 1) * _ODD[:1])
        while live.size:
            turn += 1
            draw = _mix(seed + np.uint64(turn) * _ODD[1:2])
            time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / (high - low)
            near = time <= limit
            live, time, limit, seed, draw = live[near], time[near], limit[near], seed[near], draw[near]
            dart = _mix(draw)
            inside = low + (dart >> np.uint64(40)) * 2.0**-24 * (high - low) < weight[live]
            value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            coordinate = owner[live] * int(size) + ((dart >> np.uint64(8)) % size).astype(np.int64)
            np.minimum.at(flat, coordinate[inside], value[inside])
        low, high, zone = high, high * 2, zone + 1


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key per band: equal where all of the band's coordinates are."""
    parts = signatures.reshape(len(signatures), bands, -1)
    mixed = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for j in range(parts.shape[2]):
        mixed = _mix(mixed + parts[:, :, j] * _ODD[2])
    return mixed.view(np.int64)
