"""A compressed radix tree that maps byte strings to their smallest owner."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from os.path import commonprefix


class Terminal:
    """A stored string: its smallest owner, how many rows it stands for, and
    the rows that were inserted with it."""

    __slots__ = ("owner", "size", "members")

    def __init__(self) -> None:
        self.owner = None
        self.size = 0
        self.members: list[int] = []

    def add(self, owner: tuple, size: int, member: int) -> None:
        self.owner = owner if self.owner is None else min(self.owner, owner)
        self.size += size
        self.members.append(member)


class RadixTree:
    """Insert strings with :meth:`add`, then read every terminal once from
    :meth:`terminals`.

    Edges carry whole substrings, so the tree has at most two nodes a string.
    When the stored bytes pass ``budget``, the largest subtree under the root
    moves to a temporary file, and so do later strings that lead to it; each
    such file is read back as a tree of its own. Files vanish when closed.
    """

    def __init__(self, budget: int = 64 << 20, skip: int = 0) -> None:
        self.budget = budget
        self.skip = skip
        self.bytes = 0
        self.root: list = [{}, None]  # children by first byte: [label, node]; terminal
        self.weights: dict[int, int] = {}
        self.spilled: dict[int, Spill] = {}

    def add(self, key: bytes, owner: tuple, size: int, member: int) -> Terminal | None:
        """Count ``size`` rows for ``key``. Returns its terminal, or None when the
        string went to a file."""
        branch = key[self.skip] if len(key) > self.skip else -1
        if branch in self.spilled:
            self.spilled[branch].write(key, owner, size, member)
            return None
        terminal, grown = self._insert(key, self.skip, owner, size, member)
        grown += 16
        self.bytes += grown
        self.weights[branch] = self.weights.get(branch, 0) + grown
        if self.bytes > self.budget and len(self.weights) + len(self.spilled) > 1:
            self._spill(max(self.weights, key=self.weights.get))
        return terminal

    def _insert(self, key: bytes, at: int, owner: tuple, size: int,
                member: int) -> tuple[Terminal, int]:
        """Walk and extend the tree; returns the terminal and the label bytes added."""
        node, grown = self.root, 0
        while at < len(key):
            edge = node[0].get(key[at])
            if edge is None:
                leaf: list = [{}, None]
                node[0][key[at]] = [key[at:], leaf]
                grown, node, at = len(key) - at, leaf, len(key)
                continue
            label, child = edge
            if key.startswith(label, at):
                node, at = child, at + len(label)
                continue
            shared = len(commonprefix([label, key[at:at + len(label)]]))
            middle: list = [{label[shared]: [label[shared:], child]}, None]
            node[0][key[at]] = [label[:shared], middle]
            node, at = middle, at + shared
        if node[1] is None:
            node[1] = Terminal()
        node[1].add(owner, size, member)
        return node[1], grown

    def _walk(self, prefix: bytes, node: list) -> Iterator[tuple[bytes, Terminal]]:
        stack = [(prefix, node)]
        while stack:
            prefix, node = stack.pop()
            if node[1] is not None:
                yield prefix, node[1]
            stack += [(prefix + label, child) for label, child in node[0].values()]

    def _spill(self, branch: int) -> None:
        """Move one subtree under the root to a file."""
        if branch == -1 or branch not in self.root[0]:
            self.weights.pop(branch)
            return
        label, child = self.root[0].pop(branch)
        file = self.spilled[branch] = Spill(self.skip)
        for rest, terminal in self._walk(label, child):
            file.write(rest, terminal.owner, terminal.size, terminal.members, whole=False)
        self.bytes -= self.weights.pop(branch)

    def strings(self) -> Iterator[tuple[bytes, Terminal]]:
        """Every string that is still in memory, with its terminal."""
        return self._walk(b"", self.root)

    def terminals(self) -> Iterator[Terminal]:
        for _, terminal in self._walk(b"", self.root):
            yield terminal
        self.root = [{}, None]
        for file in self.spilled.values():
            yield from file.terminals(self.budget)


class Spill:
    """Strings of one subtree in a temporary file, without the ``skip`` bytes
    that all strings of their tree share."""

    def __init__(self, skip: int) -> None:
        self.skip = skip
        self.file = tempfile.TemporaryFile()
        self.shared: bytes | None = None

    def write(self, key: bytes, owner: tuple, size: int, members: int | list[int], whole: bool = True) -> None:
        rest = key[self.skip:] if whole else key
        self.shared = rest if self.shared is None else commonprefix([self.shared, rest])
        pickle.dump((rest, owner, size, members), self.file)

    def terminals(self, budget: int) -> Iterator[Terminal]:
        self.file.seek(0)
        tree = RadixTree(budget, skip=len(self.shared or b""))
        with self.file:
            while True:
                try:
                    key, owner, size, members = pickle.load(self.file)
                except EOFError:
                    break
                first, *others = members if isinstance(members, list) else [members]
                tree.add(key, owner, size, first)
                for other in others:
                    tree.add(key, owner, 0, other)
        yield from tree.terminals()
