"""Token ids of whole texts, with a bounded per-process memory of word encodings.

A byte-level tokenizer never merges across the boundary before a single space
or line break, nor between a letter and the punctuation after it.  So most texts
can be cut there and the ids of repeated words looked up, many words at once.
Texts with runs of white space or with a special token's string are encoded
whole, which keeps every id equal to the tokenizer's own.  Words are told apart
by 64-bit hashes.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cleave.llm.shingles import BYTES, prefix_sums, scrambled, texts_in_chunks

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space that touches other white space or the end of the text.
_RUN_OF_SPACES = re.compile(rf"[{_SPACE}](?:[{_SPACE}]|\Z)")
#: Word encodings kept per Python process before the memory starts anew (about 40 bytes each).
MAX_WORDS = 3_000_000
#: Words looked up at once, and new words joined to one text.
BLOCK, JOINED = 1 << 17, 256


def _bytes_where(*values: int) -> np.ndarray:
    found = np.zeros(256, bool)
    found[[*values]] = True
    return found


_BLANK = _bytes_where(*range(9, 14), 32)
_LEADS_WORD = _bytes_where(10, 32)
_LETTER = _bytes_where(*range(65, 91), *range(97, 123))
#: ASCII punctuation but for the apostrophe, which may begin a contraction.
_MARK = _bytes_where(*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127))
#: First bytes of all white space beyond ASCII, and of much else.
_WIDE = _bytes_where(0xC2, 0xE1, 0xE2, 0xE3)


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file, by default ``byte_bpe_50k.json`` under TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        self._by_word = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        self._special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()
        if self._by_word:
            # In a byte-level vocabulary every character of a piece stands for one byte.
            pieces = self._tokenizer.get_vocab(with_added_tokens=False)
            self._sizes = np.zeros(self._tokenizer.get_vocab_size() + 1, np.int64)
            self._sizes[list(pieces.values())] = [len(piece) for piece in pieces]

    def _forget(self) -> None:
        # Sorted word hashes, where each word's ids begin and how many they are, and all ids.
        self._known = np.zeros(0, np.uint64)
        self._begins, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids, self._used = np.zeros(1 << 20, "<u4"), 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words and return where their ids begin and how many they are.

        Words that begin with their space are joined to long texts, whose ids are cut at the words' sizes.
        """
        joins = _LEADS_WORD[data[starts]] & ~_BLANK[data[ends - 1]]
        joined, alone = np.flatnonzero(joins), np.flatnonzero(~joins)
        ids = self._encode([data[a:b].tobytes().decode() for a, b in zip(starts[alone], ends[alone])])
        counts = np.zeros(len(starts), np.int64)
        counts[alone] = [len(i) for i in ids]
        if len(joined):
            sizes = ends[joined] - starts[joined]
            word_ends = sizes.cumsum()
            text = data[_spread(starts[joined], sizes)].tobytes()
            cuts = [0, *word_ends[JOINED - 1 : -1 : JOINED].tolist(), len(text)]
            together = np.concatenate(self._encode([text[a:b].decode() for a, b in zip(cuts, cuts[1:])]))
            id_ends = self._sizes[together].cumsum().searchsorted(word_ends) + 1
            counts[joined] = np.diff(id_ends, prepend=0)
            ids.append(together)
        ids = np.concatenate(ids)
        begins = np.zeros(len(starts), np.int64)
        order = np.concatenate([alone, joined])
        begins[order] = self._used + counts[order].cumsum() - counts[order]
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(len(self._ids) + len(ids), "<u4")])
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return begins, counts

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words between ``starts`` and ``ends``, and how many each word has."""
        first = starts[0]
        sums, factors = prefix_sums(data[first : ends[-1]], BYTES)
        a, b = starts - first, ends - first
        names = scrambled((sums[b] - sums[a]) * factors[a] + (b - a).astype(np.uint64))
        order = np.argsort(names)
        names = names[order]
        heads = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        distinct = names[heads]
        if len(self._known) > MAX_WORDS:
            self._forget()
        at = self._known.searchsorted(distinct)
        new = np.ones(len(at), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != distinct[inside]
        if new.any():
            words = order[heads[new]]
            begins, counts = self._learn(data, starts[words], ends[words])
            self._known = np.insert(self._known, at[new], distinct[new])
            self._begins = np.insert(self._begins, at[new], begins)
            self._counts = np.insert(self._counts, at[new], counts)
            at += new.cumsum() - new
        entry = np.empty(len(names), np.int64)
        entry[order] = np.repeat(at, np.diff(heads, append=len(names)))
        counts = self._counts[entry]
        return self._ids[_spread(self._begins[entry], counts)], counts

    def _needs_whole(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which texts can't be cut into words."""
        found = np.zeros(len(bounds) - 1, bool)
        blank = _BLANK[data]
        runs = np.flatnonzero(blank[1:] & blank[:-1])
        found[bounds.searchsorted(runs, "right") - 1] = True
        wide = np.unique(bounds.searchsorted(np.flatnonzero(_WIDE[data]), "right") - 1)
        for i in wide[~found[wide]]:
            found[i] = bool(_RUN_OF_SPACES.search(data[bounds[i] : bounds[i + 1]].tobytes().decode()))
        whole = data.tobytes()
        for special in self._special:
            if special in whole:
                found |= [special in whole[a:b] for a, b in zip(bounds, bounds[1:])]
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if not self._by_word:
            return [ids.tobytes() for ids in self._encode([t or "" for t in texts.to_pylist()])]
        out: list[bytes] = []
        for _, data, bounds in texts_in_chunks(texts):
            whole = self._needs_whole(data, bounds)
            cut = _LEADS_WORD[data]
            cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
            cut[bounds[:-1][np.diff(bounds) > 0]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            if whole.any():
                by_word = ~whole[bounds.searchsorted(starts, "right") - 1]
                starts, ends = starts[by_word], ends[by_word]
            found = [self._look_up(data, starts[i : i + BLOCK], ends[i : i + BLOCK]) for i in range(0, len(starts), BLOCK)]
            ids = b"".join(ids.tobytes() for ids, _ in found)
            before = 4 * np.concatenate([[0], *(counts for _, counts in found)]).cumsum()
            cuts = before[starts.searchsorted(bounds)].tolist()
            of_texts = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            for i in np.flatnonzero(whole):
                of_texts[i] = self._encode([data[bounds[i] : bounds[i + 1]].tobytes().decode()])[0].tobytes()
            out += of_texts
        return out


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions begins[i], begins[i] + 1, ... of each span, one span after another."""
    ends = counts.cumsum()
    return np.repeat(begins - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def encoded(batches, column: str, tokenizer_json: str, end_id: int, rows: int = 512):
    """Yield (record batch slice, its texts' ids as bytes, each closed by ``end_id``)."""
    encode, end = encoder(tokenizer_json).encode, np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, [ids + end for ids in encode(part.column(column))]
