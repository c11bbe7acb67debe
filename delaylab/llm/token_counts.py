"""Count greedy WordPiece tokens in linear time without materializing the tokens.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization"). When the trie has no matching edge, a
failure link points to where matching resumes after popping the longest matching pieces, and a precomputed
count gives the number of pieces popped. Each character is read once, so there is no limit on word length.
"""

from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache

import regex
import sentencepiece
from pyspark.sql import DataFrame

from delaylab.llm.corpus import map_texts

CONTINUATION_PREFIX = "##"
WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_CACHED_CHUNKS = 2**18
MAX_CACHED_LENGTH = 64

# Each punctuation mark is a separate word; ASCII symbols count as punctuation.
_PUNCTUATION_CHARS = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION_CHARS}]|[^\s{_PUNCTUATION_CHARS}]+")
# Trie roots for word-initial pieces and continuation pieces.
_START, _INSIDE = 0, 1
_NO_LINK = -1


def read_word_pieces(path: str) -> list[str]:
    """Load a vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces rather than continuation pieces, so its pieces are converted to
    WordPiece format. Its single-character pieces are valid in both positions.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as file:
            return [line.rstrip("\n") for line in file]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        pieces.add(
            piece[1:]
            if piece.startswith(WORD_START_MARKER)
            else CONTINUATION_PREFIX + piece
        )
        if len(piece) == 1:
            pieces.add(piece)
    return sorted(pieces - {""})


class WordPieceAutomaton:
    """A vocabulary trie in which each node has a failure link and the number of pieces popped along it."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminals = {self._insert(piece) for piece in pieces}
        self._links = [_NO_LINK] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                self._links[node], self._pops[node] = (
                    (_INSIDE, 1) if node in terminals else self._fail(parent, character)
                )
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if the vocabulary cannot tokenize it."""
        node, n_pieces = _START, 0
        for character in word:
            if (child := self._children[node].get(character)) is None:
                child, n_popped = self._fail(node, character)
                if child == _NO_LINK:
                    return None
                n_pieces += n_popped
            node = child
        while node not in (_INSIDE, _NO_LINK):
            node, n_pieces = self._links[node], n_pieces + self._pops[node]
        return n_pieces if node == _INSIDE else None

    def _insert(self, piece: str) -> int:
        node = _INSIDE if piece.startswith(CONTINUATION_PREFIX) else _START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fail(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches. Return the node reached and the number of pieces popped."""
        n_popped = 0
        while self._links[node] != _NO_LINK:
            node, n_popped = self._links[node], n_popped + self._pops[node]
            if character in self._children[node]:
                return self._children[node][character], n_popped
        return _NO_LINK, 0


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are split on whitespace and punctuation, preserving case. A word that cannot be tokenized counts
    as one unknown token. All counts are 0 for null, empty or whitespace-only text.
    """

    def count_chunk(chunk: str) -> tuple[int, int, int]:
        counts = [automaton.count(word) for word in _WORD_PATTERN.findall(chunk)]
        n_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + n_unknown, n_unknown

    def make_counter() -> Callable[[str], tuple]:
        count_cached = lru_cache(MAX_CACHED_CHUNKS)(count_chunk)

        def count_text(text: str) -> tuple:
            chunks = text.split(" ")
            counts = [
                (
                    count_cached(chunk)
                    if len(chunk) <= MAX_CACHED_LENGTH
                    else count_chunk(chunk)
                )
                for chunk in chunks
            ]
            return tuple(map(sum, zip(*counts)))

        return count_text

    return map_texts(docs, make_counter, "n_words long, n_tokens long, n_unknown long")
