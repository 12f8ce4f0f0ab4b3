"""Byte-pair encoding as a deterministic finite-state transducer.

The encoding of any prefix of a pretoken ends in exactly one token, and that
token depends only on the tokens that end inside the longest suffix which
can still grow into a vocabulary entry.  A state therefore holds that suffix,
the token ending at each of its positions and the token counts there,
relative to the present one.  Reading a byte moves to the next state and
emits the change in the number of tokens.  States and transitions are made
when text first needs them and kept up to a bound.
"""

from __future__ import annotations

import functools
import json

import numpy as np

#: Transitions kept in one process before it starts afresh.
MAX_TRANSITIONS = 300_000
#: Pretokens read side by side.
PART = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _byte_symbols() -> dict[str, int]:
    """The printable stand-in of every byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BpeTransducer:
    """Counts and ids of a byte-level BPE vocabulary, one pretoken at a time."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers are supported")
        if spec["pre_tokenizer"].get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("a prefix space or a normaliser is not supported")
        stand_in = _byte_symbols()
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ids = {
            bytes(stand_in[c] for c in token): i for token, i in model["vocab"].items() if token not in self.specials
        }
        self.tokens = {i: t for t, i in self.ids.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(stand_in[c] for c in x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            left, right = self.ids[a], self.ids[b]
            self.merges.setdefault((left, right), rank)
            self.made.setdefault(self.ids[a + b], (rank, left, right))
        self.prefixes = {t[:k] for t in self.ids for k in range(1, len(t))}
        self.whole = {i for t, i in self.ids.items() if self.merge(t) == [i]}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self._reset()

    def _reset(self) -> None:
        start = (b"", (-1,), (0,))
        self._numbers = {start: 0}
        self._states = [start]
        self._filled = 0
        self._keys = np.full(1 << 19, -1, np.int64)
        self._steps = np.zeros((1 << 19, 3), np.int32)

    def merge(self, text: bytes) -> list[int]:
        """Encode by merging the best-ranked pair again and again: the definition, used to compile."""
        parts = [self.ids[text[i:i + 1]] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.merges.get(pair, 1 << 60) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == 1 << 60:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [self.ids[self.tokens[parts[i]] + self.tokens[parts[i + 1]]]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their texts stand side by side.

        Undo the merges beside the seam, latest first: the pair across the seam
        must never have been due before the merge that is undone.  Of equal
        merges the leftmost comes first.
        """
        due = 1 << 60
        while self.merges.get((left, right), 1 << 60) >= due:
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                due, left = made_left[0], made_left[2]
            else:
                due, right = made_right[0] + 1, made_right[1]
        return False

    def _compile(self, state: int, byte: int) -> tuple[int, int, int]:
        """The transition for a byte: next state, tokens emitted, token that now ends the text."""
        suffix, lasts, counts = self._states[state]
        grown = suffix + bytes([byte])
        for k in range(len(grown)):
            token = self.ids.get(grown[k:])
            if token in self.whole and (lasts[k] < 0 or self._may_follow(lasts[k], token)):
                break
        else:
            raise ValueError("the vocabulary has no token for a single byte")
        emitted = counts[k] + 1
        keep = next((i for i in range(len(grown)) if grown[i:] in self.prefixes), len(grown))
        # A position whose predecessor is the text's start keeps -1: any token may begin there.
        key = (
            grown[keep:],
            (*lasts[keep:], token),
            (*(c - emitted for c in counts[keep:]), 0),
        )
        number = self._numbers.setdefault(key, len(self._states))
        if number == len(self._states):
            self._states.append(key)
        return number, emitted, token

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each transition, or of the free place where it belongs."""
        mask = len(self._keys) - 1
        slot = ((keys.astype(np.uint64) * _MIX) >> np.uint64(40)).astype(np.int64) & mask
        seen = self._keys[slot]
        wrong = np.flatnonzero((seen != keys) & (seen >= 0))
        while wrong.size:
            slot[wrong] = (slot[wrong] + 1) & mask
            seen = self._keys[slot[wrong]]
            wrong = wrong[(seen != keys[wrong]) & (seen >= 0)]
        return slot

    def _insert(self, keys: np.ndarray, steps: np.ndarray) -> None:
        """Put new transitions into the table, doubling it when it gets crowded."""
        self._filled += len(keys)
        if 3 * self._filled > 2 * len(self._keys):
            held = self._keys >= 0
            keys, steps = np.concatenate([self._keys[held], keys]), np.concatenate([self._steps[held], steps])
            self._keys = np.full(2 * len(self._keys), -1, np.int64)
            self._steps = np.zeros((len(self._keys), 3), np.int32)
        while keys.size:
            slot = self._find(keys)
            self._keys[slot] = keys
            won = self._keys[slot] == keys
            self._steps[slot[won]] = steps[won]
            keys, steps = keys[~won], steps[~won]

    def _step(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """Next state, emitted count and last token for each state and byte read."""
        keys = states << 8 | read
        slot = self._find(keys)
        missing = self._keys[slot] < 0
        if missing.any():
            new = np.unique(keys[missing])
            self._insert(new, np.array([self._compile(k >> 8, k & 255) for k in new.tolist()], np.int32))
            slot = self._find(keys)
        return self._steps[slot]

    def _run(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Read all pretokens side by side, a byte of each at a time.

        Gives the counts, the token that ends at each byte, and where the
        bytes of each pretoken begin and stop.
        """
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        stop = np.cumsum(length)
        begin = stop - length
        read = np.frombuffer(b"".join(raw), np.uint8)
        last = np.zeros(len(read), np.int32)
        order = np.argsort(-length, kind="stable")
        alive = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
        state = np.zeros(len(words), np.int64)
        total = np.zeros(len(words), np.int64)
        where = begin[order]
        for j, n in enumerate(alive.tolist()):
            step = self._step(state[:n], read[where[:n] + j])
            state[:n] = step[:, 0]
            total[:n] += step[:, 1]
            last[where[:n] + j] = step[:, 2]
        counts = np.empty_like(total)
        counts[order] = total
        return counts, last, begin, stop

    def _in_parts(self, words: list[str]):
        """Run over a few pretokens at a time, starting afresh when the tables are full."""
        for lo in range(0, len(words), PART):
            if self._filled > MAX_TRANSITIONS:
                self._reset()
            yield self._run(words[lo:lo + PART])

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each pretoken."""
        return np.concatenate([np.zeros(0, np.int64), *(run[0] for run in self._in_parts(words))])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pretokens one after another, and the number of ids of each."""
        flat, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for counts, last, begin, stop in self._in_parts(words):
            ids = np.empty(int(counts.sum()), np.uint32)
            put = np.cumsum(counts) - 1
            open_ = np.flatnonzero(stop > begin)
            at = stop[open_]
            while open_.size:
                token = last[at - 1]
                ids[put[open_]] = token
                put[open_] -= 1
                at = at - self.sizes[token]
                more = at > begin[open_]
                open_, at = open_[more], at[more]
            flat.append(ids)
            sizes.append(counts)
        return np.concatenate(flat), np.concatenate(sizes)


@functools.lru_cache(maxsize=2)
def transducer(tokenizer_json: str) -> BpeTransducer:
    """The transducer of a tokenizer file's text, built once in each process."""
    return BpeTransducer(tokenizer_json)
