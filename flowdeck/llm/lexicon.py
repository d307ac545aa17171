"""A minimal acyclic transducer from words to token ids, in one memory-mapped file.

Words that share an ending share the states that spell it. Each arc carries
how many words come before those behind it, so the sum along a word's path is
its place in the sorted word list; that place leads to the word's ids. The
bytes of ``compile_lexicon`` hold 32-bit numbers, then the arcs' letters.
"""

from __future__ import annotations

import mmap
import tempfile
from array import array

LETTERS = [bytes([byte]) for byte in range(256)]


def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """The transducer of ``entries`` (word to ids, packed as 32-bit numbers) as bytes."""
    words = sorted((word.encode(), ids) for word, ids in entries.items())
    states: dict[tuple, int] = {}
    listed: list[tuple] = []
    sizes: list[int] = []

    def settle(node: list) -> int:
        """The number of the state that accepts what ``node`` accepts; made if there is none yet."""
        shape = (node[0], tuple(node[1]))
        if shape not in states:
            states[shape] = len(listed)
            listed.append(shape)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return states[shape]

    path, last = [[False, []]], b""
    for word, _ in [*words, (b"", b"")]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        for depth in range(len(last), shared, -1):  # nothing more can follow these
            target = settle(path.pop())
            path[-1][1].append((last[depth - 1], target))
        path.extend([False, []] for _ in range(len(word) - shared))
        if word:
            path[-1][0] = True
        last = word
    root = settle(path[0])

    first, labels, targets, before = array("i"), bytearray(), array("i"), array("i")
    for final, arcs in listed:
        first.append(len(labels))
        passed = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            before.append(passed)
            passed += sizes[target]
    first.append(len(labels))
    finals = array("i", [int(final) for final, _ in listed])
    offsets, ids = array("i", [0]), array("i")
    for _, own in words:
        ids.frombytes(own)
        offsets.append(len(ids))
    parts = [first, targets, before, finals, offsets, ids]
    return b"".join(part.tobytes() for part in [array("i", [root, *map(len, parts)]), *parts]) + bytes(labels)


class Lexicon:
    """Looks words up in the memory-mapped transducer."""

    def __init__(self, data: bytes):
        with tempfile.TemporaryFile() as file:  # has no name that could outlive the process
            file.write(data)
            file.flush()
            self.mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        head = memoryview(self.mapped)[:28].cast("i")
        self.labels = 4 * sum(head[1:], start=7)
        numbers = memoryview(self.mapped)[:self.labels].cast("i")
        self.root, at, parts = head[0], 7, []
        for length in head[1:]:
            parts.append(numbers[at:at + length])
            at += length
        self.first, self.targets, self.before, self.finals, self.offsets, self.ids = parts

    def find(self, word: str) -> bytes | None:
        """The packed ids of ``word``, or None if the lexicon lacks it."""
        state, place, labels = self.root, 0, self.labels
        for byte in word.encode():
            arc = self.mapped.find(LETTERS[byte], labels + self.first[state], labels + self.first[state + 1]) - labels
            if arc < 0:
                return None
            state, place = self.targets[arc], place + self.before[arc]
        return self.ids[self.offsets[place]:self.offsets[place + 1]].tobytes() if self.finals[state] else None
