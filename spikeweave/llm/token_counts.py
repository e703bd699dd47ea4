"""Word-piece token counts by a linear longest-match automaton.

The vocabulary is a trie whose nodes have failure links: where no child fits
the next character, the link says how many pieces the text so far has filled
and which node holds the rest.  Counts are stored and not the pieces, so a
word takes one pass however many pieces it has.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMO_WORDS = 400_000
WORD = re.compile(r"[^\W_]+|[^\s]")
UNKNOWN = 1 << 40


@dataclass
class PieceAutomaton:
    """Trie nodes: children, failure link, pieces filled on the way there, and pieces left at a word's end."""

    children: list[dict] = field(default_factory=lambda: [{}, {}])
    link: list[int] = field(default_factory=lambda: [-1, -1])
    filled: list[int] = field(default_factory=lambda: [0, 0])
    rest: list[int] = field(default_factory=list)

    def count(self, word: str) -> int:
        """Pieces of one word by greedy longest match; ``UNKNOWN`` + 1 if some part fits no piece."""
        node = total = 0
        for letter in word:
            while letter not in self.children[node]:
                total += self.filled[node]
                node = self.link[node]
                if node < 0:
                    return UNKNOWN + 1
            node = self.children[node][letter]
        return total + self.rest[node] if self.rest[node] >= 0 else UNKNOWN + 1


def build_automaton(initial: list[str], inner: list[str]) -> PieceAutomaton:
    """Automaton over pieces that start a word (``initial``) and pieces that go on with it (``inner``)."""
    trie, whole = PieceAutomaton(), set()
    for root, pieces in ((0, initial), (1, inner)):
        for piece in filter(None, pieces):
            node = root
            for letter in piece:
                if letter not in trie.children[node]:
                    trie.children[node][letter] = len(trie.children)
                    trie.children.append({}), trie.link.append(-1), trie.filled.append(0)
                node = trie.children[node][letter]
            whole.add(node)
    queue = deque([0, 1])
    while queue:
        node = queue.popleft()
        for letter, child in trie.children[node].items():
            queue.append(child)
            if child in whole:
                trie.link[child], trie.filled[child] = 1, 1
                continue
            at, filled = trie.link[node], trie.filled[node]
            while at >= 0 and letter not in trie.children[at]:
                filled += trie.filled[at]
                at = trie.link[at]
            if at >= 0:
                trie.link[child], trie.filled[child] = trie.children[at][letter], filled
    trie.rest = [-1] * len(trie.children)
    trie.rest[1] = 0
    for start in range(len(trie.rest)):
        path, node = [], start
        while node >= 0 and trie.rest[node] < 0:
            path.append(node)
            node = trie.link[node]
        for back in reversed(path if node >= 0 else []):
            trie.rest[back] = trie.rest[trie.link[back]] + trie.filled[back]
    return trie


def vocabulary(model_file: str) -> tuple[list[str], list[str]]:
    """Initial and inner pieces of a SentencePiece vocabulary file; its word mark means a word's start."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    inner = [p for p in pieces if "▁" not in p]
    return [p[1:] for p in pieces if p[0] == "▁"] + [p for p in inner if len(p) == 1], inner


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row of ``docs`` (doc_id, text).

    Words are runs of letters and digits, and single other characters; white
    space parts them.  A word that no pieces fill is one unknown token.  Null
    and empty texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(automaton))

    def run(batches):
        count = PieceAutomaton(**shared.value).count

        class Counts(dict):
            # Per string between white space: words, tokens and unknown words, 40 bits apart.
            def __missing__(self, chunk):
                words = WORD.findall(chunk.decode("utf-8", "replace"))
                value = sum(map(count, words)) + (len(words) << 80)
                if len(self) >= MEMO_WORDS:
                    self.clear()
                if len(chunk) <= 40:
                    self[chunk] = value
                return value

        look = Counts().__getitem__
        low = UNKNOWN - 1
        for batch in batches:
            sums = [sum(map(look, t.as_buffer().to_pybytes().split())) if t.is_valid else 0 for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([s >> shift & low for s in sums], pa.int64()) for shift in (80, 0, 40))],
                names=["doc_id", "n_words", "n_tokens", "n_unknown"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_tokens long, n_unknown long")
