"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021).
On a mismatch, the failure link gives the node to resume from and the number of longest-match
tokens completed, so no byte is read twice.
"""

import base64
import os
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searoom.llm.batches import BATCH_BYTES, map_texts, split_words
from searoom.llm.rows import select_id_and_text

# Word-initial tokens have a leading space; all other tokens are continuations.
WORD_START = b" "
ROOT, NOWHERE = 0, -1
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read tokens from a ``.tiktoken`` rank file or a list with ``##`` continuation prefixes.

    Defaults to a multilingual rank file in the ``TOKENIZER_DIR`` directory.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a vocabulary file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = [
        line.split()[0] for line in file.read_bytes().splitlines() if line.strip()
    ]
    if file.suffix == ".tiktoken":
        return [base64.b64decode(entry) for entry in entries]
    return [
        entry[2:] if entry.startswith(b"##") else WORD_START + entry
        for entry in entries
    ]


class LongestMatchAutomaton:
    """Counts the pieces into which taking the longest known piece, again and again, cuts a word."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}]

        def insert(token: bytes) -> int:
            node = ROOT
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            return node

        self._start = insert(WORD_START)
        terminal_nodes = {insert(token) for token in vocabulary}
        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links, self._pops = self._failure_links(children, terminal_nodes)

    @staticmethod
    def _failure_links(
        children: list[dict[int, int]], terminal_nodes: set[int]
    ) -> tuple[list[int], list[int]]:
        links = [NOWHERE] * len(children)
        pops = [0] * len(children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = ROOT, 1
                    continue
                link, pop_count = links[parent], pops[parent]
                while link != NOWHERE and byte not in children[link]:
                    link, pop_count = links[link], pop_count + pops[link]
                if link != NOWHERE:
                    links[node], pops[node] = children[link][byte], pop_count
        return links, pops

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if it cannot be tokenized greedily."""
        get_child = self._edges.get
        links = self._links
        pops = self._pops
        node, n_tokens = self._start, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                node, n_tokens = links[node], n_tokens + pops[node]
                if node == NOWHERE:
                    return 0
            node = child
        while node > ROOT:
            node, n_tokens = links[node], n_tokens + pops[node]
        return n_tokens if node == ROOT else 0


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Compute ``n_words``, ``n_tokens`` and ``n_unknown`` for each document without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Words and texts are never
    truncated; null or empty text has counts of 0. Returns one row per input row, including
    duplicates and null ids. Other columns are ignored.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts)
        token_counts = np.fromiter(map(automaton.count, words.vocabulary), np.int64)[
            words.codes
        ]

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            return np.bincount(words.owners, weights, len(texts)).astype(np.int64)

        return {
            "n_words": sum_per_text(None),
            "n_tokens": sum_per_text(np.maximum(token_counts, 1)),
            "n_unknown": sum_per_text(token_counts == 0),
        }

    schema = "n_words long, n_tokens long, n_unknown long"
    # Each distinct word is tokenized once per batch, so large batches save work.
    return map_texts(select_id_and_text(docs), count_batch, schema, BATCH_BYTES)
