"""Token counts that follow edits without encoding a text again.

A text's pre-tokens are the leaves of a segment tree that holds their bytes
and token counts; inner nodes hold the sums. An edit finds the leaves it
touches by descending the tree. The new text is encoded together with one
leaf before it and as many after it as it takes until the split falls on an
old leaf boundary again. From there on nothing can change. The sums above the
touched leaves are updated.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.llm import byte_pairs


class TokenTree:
    """Segment tree over the pre-tokens of one text."""

    def __init__(self, vocabulary: byte_pairs.Vocabulary, data: bytes, sizes: np.ndarray, counts: np.ndarray):
        self.vocabulary, self.encoded_bytes = vocabulary, 0
        self.base = 1 << max(0, int(len(sizes) - 1).bit_length())
        self.leaves = np.split(np.frombuffer(data, np.uint8), np.cumsum(sizes)[:-1]) if len(sizes) else []
        self.leaves = [leaf.tobytes() for leaf in self.leaves]
        self.sums = np.zeros((2 * self.base, 2), np.int64)
        self.sums[self.base:self.base + len(sizes), 0] = sizes
        self.sums[self.base:self.base + len(sizes), 1] = counts
        level = self.base
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def text(self) -> bytes:
        return b"".join(self.leaves)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds the byte at ``offset``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.base:
            node *= 2
            if offset - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return min(node - self.base, len(self.leaves) - 1), start

    def _put(self, leaf: int, text: bytes, count: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.base
        change = np.array([len(text), count]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def _filled(self, leaf: int, step: int) -> int:
        """The next leaf in a direction that still has text, or one past the end."""
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; both cut between characters."""
        size = int(self.sums[1, 0])
        if not self.leaves:
            self.leaves = [b""]
        if start >= size and size:
            first, at = self._leaf_at(size - 1)
        else:
            first, at = self._leaf_at(start)
        last, last_at = self._leaf_at(max(start, min(end, size) - 1)) if size else (first, at)
        last = max(first, last)
        after = (self.leaves[last][end - last_at:] if last != first else self.leaves[first][end - at:])
        changed = self.leaves[first][:start - at] + new
        before = self._filled(first, -1)
        if before >= 0:
            first, changed = before, self.leaves[before] + changed
        text, fixed, after_last = changed + after, len(changed), self._filled(last, 1)
        old = {len(text): after_last}
        while True:
            starts, counts = self._encode(text)
            meets = [s for s in starts if s >= fixed and s in old and s < len(text)]
            if meets or after_last >= len(self.leaves):
                break
            # Two more leaves: the split of a text's last one may depend on what follows.
            for _ in range(2):
                if after_last < len(self.leaves):
                    old[len(text)] = after_last
                    text += self.leaves[after_last]
                    last, after_last = after_last, self._filled(after_last, 1)
        if meets:
            cut = meets[0]
            last, count = old[cut] - 1, int(sum(c for s, c in zip(starts, counts) if s < cut))
            text = text[:cut]
        else:
            count = int(sum(counts))
        self._put(first, text, count)
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._put(leaf, b"", 0)

    def _encode(self, text: bytes):
        self.encoded_bytes += len(text)
        for _, data, starts, ends, _ in byte_pairs.pre_tokens(pa.array([text.decode()])):
            return starts.tolist(), self.vocabulary.encode(data, starts, ends)[0].tolist()


def counts_after_edits(vocabulary, text: Column, pattern: str, replacement: str) -> Column:
    """Token counts of every whole text before and after replacing all matches of a pattern.

    Returns a struct: n_tokens, n_edits, n_tokens_after, and encoded_bytes,
    the text that had to be encoded for the edits. The pattern is a Python
    regular expression on characters. A null text counts as empty.
    """
    search, new = re.compile(pattern), replacement.encode()

    @F.arrow_udf("struct<n_tokens:bigint,n_edits:bigint,n_tokens_after:bigint,encoded_bytes:bigint>")
    def count(column: pa.Array) -> pa.Array:
        rows = [np.zeros((0, 4), np.int64)]
        for _, data, starts, ends, bounds in byte_pairs.pre_tokens(column):
            counts, _ = vocabulary.value.encode(data, starts, ends)
            sums = np.append(0, np.cumsum(counts))
            out = np.zeros((len(bounds) - 1, 4), np.int64)
            out[:, 0] = out[:, 2] = np.diff(sums[bounds])
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = data[starts[a]:ends[b - 1]].tobytes() if a < b else b""
                text = own.decode()
                edits = [(m.start(), m.end()) for m in search.finditer(text)]
                if edits:
                    tree = TokenTree(vocabulary.value, own, (ends - starts)[a:b], counts[a:b])
                    for x, y in reversed(edits):
                        at = len(text[:x].encode())
                        tree.replace(at, at + len(text[x:y].encode()), new)
                    out[i, 1:] = len(edits), tree.tokens, tree.encoded_bytes
            rows.append(out)
        rows = np.concatenate(rows)
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(4)],
                                          ["n_tokens", "n_edits", "n_tokens_after", "encoded_bytes"])
    return count(text)
