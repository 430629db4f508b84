"""Batch byte-pair encoding (BPE) of words in a single depth-first traversal of their trie.

Dropping the last token of an encoding yields the encoding of the remaining prefix (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). It is therefore enough to store the last token of each prefix: the unique
token that ends at that position and is compatible with the last token of the preceding text. The traversal
computes this state once per byte of the trie and reuses it for all words that share the prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cache


class TrieNode:
    """A path-compressed trie node, storing its full prefix and the token ids of the word ending here, if any."""

    __slots__ = ("path", "children", "ids")

    def __init__(self, path: bytes = b"") -> None:
        self.path = path
        self.children: dict[int, TrieNode] = {}
        self.ids: list[int] | None = None

    def insert(self, word: bytes) -> list[int]:
        """Insert a word under this root and return its token id list, which is populated when the trie is encoded."""
        node = self
        while (depth := len(node.path)) < len(word):
            child = node.children.get(word[depth])
            if child is None:
                child = node.children[word[depth]] = TrieNode(word)
            elif not word.startswith(child.path):
                prefix_len = depth + 1
                while (
                    prefix_len < len(word)
                    and word[prefix_len] == child.path[prefix_len]
                ):
                    prefix_len += 1
                split_node = TrieNode(word[:prefix_len])
                split_node.children[child.path[prefix_len]] = child
                child = node.children[word[depth]] = split_node
            node = child
        if node.ids is None:
            node.ids = []
        return node.ids

    def depth_first(self) -> Iterator[tuple[int, TrieNode]]:
        """Yield (parent path length, node) pairs in pre-order."""
        stack = [(0, self)]
        while stack:
            parent_depth, node = stack.pop()
            yield parent_depth, node
            for child in node.children.values():
                stack.append((len(node.path), child))


class MergeRules:
    """Byte-level BPE merge rules, indexed for looking up the last token of a prefix."""

    def __init__(
        self, ids: Mapping[bytes, int], merges: Iterable[tuple[bytes, bytes]]
    ) -> None:
        tokens = {piece: ids[piece] for piece in (bytes([byte]) for byte in range(256))}
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._made_by = dict.fromkeys(tokens.values(), (-1, -1, -1))
        for rank, (left, right) in enumerate(merges):
            if (
                left not in tokens
                or right not in tokens
                or not self.stay_apart(tokens[left], tokens[right])
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} cannot follow from the merges before it."
                )
            tokens[left + right] = ids[left + right]
            self._rank_of_pair[ids[left], ids[right]] = rank
            self._made_by[ids[left + right]] = rank, ids[left], ids[right]

        # Map each token prefix to the (id, length) of every token that is a suffix of it, longest first.
        token_info = {piece: (token, len(piece)) for piece, token in tokens.items()}
        prefixes = {piece[:end] for piece in tokens for end in range(1, len(piece) + 1)}
        self._endings = {
            prefix: tuple(
                token_info[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in token_info
            )
            for prefix in prefixes
        }

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. their concatenated bytes encode to the same two tokens.

        Undoes the merges that produced them in descending rank order. The tokens are incompatible if, at any step,
        the pair at their boundary would have been merged first. Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._made_by[left],
                self._made_by[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def encode(self, root: TrieNode) -> None:
        """Populate the token ids of every word in the trie, in time linear in the total bytes on its edges."""
        is_compatible = cache(self.stay_apart)
        suffix_tokens = self._endings
        # One state per prefix of the current path: its last token, that token's length, and the length of its
        # longest suffix that is also a token prefix.
        states = [(-1, 0, 0)]
        for parent_depth, node in root.depth_first():
            del states[parent_depth + 1 :]
            path, match_len = node.path, states[-1][2]
            for depth in range(parent_depth + 1, len(path) + 1):
                match_len += 1
                while (
                    candidates := suffix_tokens.get(path[depth - match_len : depth])
                ) is None:
                    match_len -= 1
                for token, length in candidates:
                    if length == depth or is_compatible(
                        states[depth - length][0], token
                    ):
                        break
                states.append((token, length, match_len))
            if node.ids is not None:
                depth = len(path)
                while depth:
                    token, length, _ = states[depth]
                    node.ids.append(token)
                    depth -= length
                node.ids.reverse()
