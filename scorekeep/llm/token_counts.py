"""Counts the tokens a unigram tokenizer would cut a text into, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a text, by its end. For each
position a dynamic programme keeps the best score of any cut up to there and the number of pieces
in that cut. Of cuts with equal scores the one whose last piece is longer wins, as in the
tokenizer itself. A character that no piece covers counts as one token for each of its bytes.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from scorekeep.llm.tables import per_text

MAX_CACHED_SEGMENTS = 300_000
MAX_CACHED_LENGTH = 64
UNKNOWN_PENALTY = 10.0
SCORE_STEP = 1 / 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log-probabilities; ``▁`` stands for a space."""

    scores: dict[str, float]

    @classmethod
    def from_model(cls, path: str) -> UnigramVocabulary:
        """Vocabulary of a sentencepiece model file.

        A unigram model brings its scores. Those of a BPE model are merge ranks, not
        log-probabilities, so its pieces get the ones Zipf's law gives to their ranks, in steps
        of 1/64 that floating-point sums hold exactly.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if all(score == int(score) for score in scores.values()):
            scores = {
                piece: -round(math.log(rank + 2) / SCORE_STEP) * SCORE_STEP
                for rank, piece in enumerate(scores)
            }
        return cls(scores)


class TokenCounter:
    """Token counts of texts; counts of short segments are remembered up to a bounded number."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece.replace("▁", " "), (len(piece), score))
        self._automaton.make_automaton()
        self._single = {piece.replace("▁", " ") for piece in vocabulary.scores if len(piece) == 1}
        self._unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        crosses = any(re.search("[^▁]▁", piece) for piece in vocabulary.scores)
        self._segments = re.compile(r"(?s).+" if crosses else r" +[^ ]*")
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Number of tokens of a text; an empty one has none."""
        if not text:
            return 0
        known, total = self._known, 0
        for segment in self._segments.findall(" " + text.replace("▁", " ")):
            tokens = known.get(segment)
            if tokens is None:
                tokens = self._best_cut(segment)
                if len(segment) <= MAX_CACHED_LENGTH:
                    if len(known) >= MAX_CACHED_SEGMENTS:
                        known.clear()
                    known[segment] = tokens
            total += tokens
        return total

    def _best_cut(self, segment: str) -> int:
        best = [0.0] + [-math.inf] * len(segment)
        tokens = [0] * (len(segment) + 1)
        unknown = [at for at, letter in enumerate(segment) if letter not in self._single]
        waiting = iter([*unknown, len(segment)])
        odd = next(waiting)
        for end, (length, score) in self._automaton.iter(segment):
            while odd < end:
                self._step_over(segment, odd, best, tokens)
                odd = next(waiting)
            start = end + 1 - length
            total = best[start] + score
            if total > best[end + 1]:
                best[end + 1] = total
                tokens[end + 1] = tokens[start] + 1
        while odd < len(segment):
            self._step_over(segment, odd, best, tokens)
            odd = next(waiting)
        return tokens[-1]

    def _step_over(self, segment: str, at: int, best: list[float], tokens: list[int]) -> None:
        """Let a character that is no piece end a cut, unless a piece ending there does better."""
        if best[at] + self._unknown > best[at + 1]:
            best[at + 1] = best[at] + self._unknown
            tokens[at + 1] = tokens[at] + len(segment[at].encode())


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; null and empty texts have 0 tokens.

    Rows are counted on their own: repeated ones appear as often as they came, and other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    count = per_text(lambda: TokenCounter(shared.value).count, LongType())
    return docs.select("doc_id", count(F.col("text").cast("string")).alias("n_tokens"))
