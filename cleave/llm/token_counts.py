"""Token counts under a unigram model, with one forward score per shared prefix.

A word's best cut into vocabulary pieces is found left to right: the best score
up to each character depends on the prefix alone.  Words in sorted order walk
through their trie, so each word starts from the scores of the prefix it shares
with the one before.  Every distinct word is scored once in a task and its count
kept for all later texts.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cleave.llm.frames import documents

#: Mark that stands for the space before a word in the vocabulary.
SPACE = "▁"
#: Word counts kept per Python process before its memory starts anew (about 60 MB).
MAX_WORDS = 500_000


def read_vocabulary(path: str | None = None) -> dict[str, float]:
    """Pieces of a sentencepiece model with a log-probability by Zipf's law of their rank.

    By default ``piece_bpe_32k.model`` under TOKENIZER_DIR.  Control, unknown and
    byte pieces are left out.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


class UnigramCounter:
    """Counts the tokens of words; a character outside the vocabulary costs one token per UTF-8 byte."""

    def __init__(self, vocabulary: dict[str, float]):
        self._scores = vocabulary
        self._longest = max(map(len, vocabulary), default=1)
        self._unknown = min(vocabulary.values(), default=0.0) - 10
        self._counts: dict[str, int] = {}

    def _add(self, words: list[str]) -> None:
        scores, longest = self._scores.get, self._longest
        best, count, before = [0.0], [0], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((word, before)))
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                top, tokens = best[end - 1] + size * self._unknown, count[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
                best.append(top)
                count.append(tokens)
            self._counts[word] = count[-1]
            before = word

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        if len(self._counts) > MAX_WORDS:
            self._counts.clear()
        split = [[SPACE + w for w in t.split()] for t in texts]
        self._add(list(set().union(*split) - self._counts.keys()))
        return [(len(words), sum(map(self._counts.__getitem__, words))) for words in split]


@functools.lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(dict(pieces))


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_pretokens`` and ``n_tokens`` of every whole text.

    Words are cut at white space and scored with the space before them.  A null
    or empty text has none.  Other columns are left out; every row is counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary.items()))

    def count(batches):
        counter = _counter(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = counter.count([t or "" for t in part.column("text").to_pylist()])
                words, tokens = np.array(found, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words), pa.array(tokens)], names=["doc_id", "n_pretokens", "n_tokens"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_pretokens long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return count_tokens(documents(spark, root), read_vocabulary())
