"""Token counts of a byte-pair vocabulary, without producing the tokens."""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.grams import add_columns

#: Stands for a space in the vocabulary.
SPACE = "▁"

#: Counts of so many different words are remembered by a task.
REMEMBERED = 400_000


class PieceCounter(dict):
    """Number of tokens by word; a word is a run of spaces with what follows up to the next space.

    No piece of such a vocabulary goes on past a space, so the words of a text can be merged alone.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(pieces.get_piece_size())
                 if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        self.ranks = {pieces.id_to_piece(i): -pieces.get_score(i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ranks):
            raise ValueError("the vocabulary has pieces that go on past a space")
        breaks = "" if any("\n" in p for p in self.ranks) else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|\n")

    def __missing__(self, word: str) -> int:
        count = self.merged(word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 40:
            self[word] = count
        return count

    def merged(self, word: str) -> int:
        """Symbols left after merging the pair of lowest rank, leftmost first, until none is known.

        ``ends[i]`` is where the symbol that starts at ``i`` ends, ``before[i]`` where the one before
        it starts: a linked list over positions. Characters without a piece count as their bytes.
        """
        ranks, n = self.ranks, len(word)
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
        heapify(heap)
        merges = 0
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or middle >= n or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            merges += 1
            if end < n:
                before[end] = start
                rank = ranks.get(word[start:ends[end]])
                if rank is not None:
                    heappush(heap, (rank, start, ends[end]))
            left = before[start]
            if left >= 0:
                rank = ranks.get(word[left:end])
                if rank is not None:
                    heappush(heap, (rank, left, end))
        in_bytes = sum(len(c.encode("utf-8", "replace")) - 1 for i, c in enumerate(word)
                       if c not in ranks and ends[i] == i + 1)
        return n - merges + in_bytes

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.word.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def counted(docs: DataFrame, model_path: str, limit: int = 4096, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` of the whole text and ``over_limit`` (more than ``limit``).

    ``model_path`` names a byte-pair vocabulary in sentencepiece format that adds a space before the
    text and leaves it as it is otherwise. A null or empty text has no tokens.
    """
    model = Path(model_path).read_bytes()

    def make():
        found = counter(model)
        return lambda texts: [[found.count(t) for t in texts]]

    fields = StructType([StructField("n_tokens", LongType())])
    out = add_columns(docs, fields, make, keep=keep)
    return out.withColumn("over_limit", F.col(out.columns[-1]) > limit)
