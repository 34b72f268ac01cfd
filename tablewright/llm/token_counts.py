"""How many tokens a unigram tokenizer would make of each text, without
making them.

A best-path search over each word carries only the best score and its number
of pieces.  An Aho-Corasick automaton finds all vocabulary pieces in one pass.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.remembered import Remembered

#: Stands for a space, as the first character of each word.
SPACE = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


def default_pieces() -> str:
    """The 32k piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[tuple[str, float]]:
    """A unigram vocabulary from the ordinary pieces of a sentencepiece model.

    Merge-order scores, which BPE models have, are no probabilities; pieces
    then get the log probability of their order by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if all(score == int(score) for score in scores):
        total = math.log(sum(1 / (order + 2) for order in range(len(ids))))
        scores = [-math.log(order + 2) - total for order in range(len(ids))]
    return [(model.id_to_piece(i), score) for i, score in zip(ids, scores, strict=True)]


def counter(pieces: list[tuple[str, float]]) -> Callable[[str | None], int]:
    """A function from a text to its number of tokens.

    Ties follow the tokenizer: at each end position the piece that starts
    first wins, and a later one only with a higher score.  A character that no
    piece covers costs one token for each of its UTF-8 bytes.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
    single = {piece for piece, _ in pieces if len(piece) == 1}

    def tokens(word: str) -> int:
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        matches = automaton.iter(word)
        at, found = next(matches, (len(word), None))
        for end, char in enumerate(word):
            top, n = -math.inf, 0
            while at == end:  # longest first
                length, score = found
                before = end + 1 - length
                if score + best[before] > top:
                    top, n = score + best[before], count[before] + 1
                at, found = next(matches, (len(word), None))
            if char not in single and unknown + best[end] > top:
                top, n = unknown + best[end], count[end] + len(char.encode("utf-8", "replace"))
            best[end + 1], count[end + 1] = top, n
        return count[-1]

    known = Remembered(lambda word: tokens(SPACE + word))

    def count_tokens(text: str | None) -> int:
        if not text:
            return 0
        return sum(map(known.__getitem__, text.replace(SPACE, " ").removeprefix(" ").split(" ")))

    return count_tokens


def fewest_counter(pieces: list[tuple[str, int]], penalty: int) -> Callable[[str | None], int | None]:
    """As :func:`counter`, for whole-number scores, which add up exactly: of the
    cuts with the best score, the one with fewest tokens counts.

    Words end at spaces, tabs and line ends only.  A character that is no piece
    scores ``penalty`` less than the worst piece; a run of such characters is one
    token.  NULL texts give None.
    """
    scores = dict(pieces)
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(scores.values()) - penalty

    def tokens(word: str) -> int:
        # for each length: the best score, and the fewest tokens that reach it with
        # a piece at the end and with an unknown character at the end
        best, known, strange = [0], [0], [math.inf]
        matches = automaton.iter(word)
        at, found = next(matches, (len(word), None))
        for end, char in enumerate(word):
            cuts = []
            while at == end:
                length, score = found
                before = end + 1 - length
                cuts.append((best[before] + score, min(known[before], strange[before]) + 1, math.inf))
                at, found = next(matches, (len(word), None))
            if char not in scores:
                cuts.append((best[end] + unknown, math.inf, min(known[end] + 1, strange[end])))
            top = max(cut[0] for cut in cuts)
            best.append(top)
            known.append(min(cut[1] for cut in cuts if cut[0] == top))
            strange.append(min(cut[2] for cut in cuts if cut[0] == top))
        return min(known[-1], strange[-1])

    remembered = Remembered(lambda word: tokens(SPACE + word))

    def count_tokens(text: str | None) -> int | None:
        return None if text is None else sum(remembered[word] for word in re.split("[ \t\n\r]+", text) if word)

    return count_tokens


def fewest_token_count(text: Column, pieces: list[tuple[str, int]], penalty: int) -> Column:
    """The number of tokens of each text by :func:`fewest_counter`; NULL for NULL."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = fewest_counter(pieces, penalty)
        for texts in batches:
            yield pd.Series([count(text) for text in texts], dtype="Int64")

    return counts(text)


def token_count(text: Column, pieces: list[tuple[str, float]]) -> Column:
    """The number of tokens of each text; 0 for NULL and empty texts."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(pieces)
        for texts in batches:
            yield texts.map(count).astype("int64")

    return counts(text)
