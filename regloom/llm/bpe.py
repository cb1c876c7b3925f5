"""BPE encoders for whole corpora.

``RankEncoder`` encodes each text with the ranked merges of ``tiktoken``.
``TrieEncoder`` encodes distinct words by a walk over their trie.
``WordEndEncoder`` is for vocabularies that mark the ends of words. All read a
``tokenizers`` vocabulary file and give the ids that library gives.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# The split pattern of this vocabulary family: contractions, words, numbers,
# symbols, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Chunks a worker remembers before it starts afresh (about 120 MB).
CACHE_CHUNKS = 700_000
NO_MERGE = 1 << 40
# White space of this length is encoded apart: the split pattern would run out
# of stack on much longer runs.
BLANK_RUN = 100_000
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[int, int]:
    """Vocabulary character -> byte: printable bytes stand for themselves, the
    others follow from code point 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {b: b for b in printable} | {256 + i: b for i, b in enumerate(rest)}


class RankEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary file.

    Special tokens that occur in a text get their own id, as the vocabulary's
    own library does by default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        table = _byte_alphabet()
        # Tokens as strings with one character for each byte.
        self._id = {t.translate(table): i for t, i in spec["model"]["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._halves = {self._id[(a + b).translate(table)]:
                        (self._id[a.translate(table)], self._id[b.translate(table)])
                        for a, b in merges}
        if list(self._halves) != sorted(self._halves):
            raise ValueError(f"{path}: token ids don't follow the order of the merges")
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._bytes = {i: t.encode("latin-1") for t, i in self._id.items()}
        self._bytes |= {i: t.encode() for t, i in self._special.items()}
        self._prepare()

    def _prepare(self) -> None:
        ranks = {t.encode("latin-1"): i for t, i in self._id.items()}
        self._ranked = tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens=self._special)
        self._one_piece = tiktoken.Encoding("one piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                            special_tokens={})

    def _encode_long(self, text: str) -> array:
        """Token ids of a text that may hold very long white space.

        The last blank of a run belongs to the word after it, if there is one.
        """
        ids, at = array("I"), 0
        for run in BLANKS.finditer(text):
            if run.end() - run.start() >= BLANK_RUN:
                last = run.end() == len(text) or text.startswith(tuple(self._special), run.end())
                end = run.end() if last else run.end() - 1
                ids.extend(self._ranked.encode(text[at:run.start()], allowed_special="all"))
                ids.extend(self._one_piece.encode_ordinary(text[run.start():end]))
                at = end
        ids.extend(self._ranked.encode(text[at:], allowed_special="all"))
        return ids

    def encode_bytes(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers;
        null is empty."""
        encode = self._ranked.encode
        return [(array("I", encode(t or "", allowed_special="all")) if len(t or "") < BLANK_RUN
                 else self._encode_long(t)).tobytes() for t in texts]

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text as arrays of unsigned 32-bit integers."""
        return [np.frombuffer(b, "<u4") for b in self.encode_bytes(texts)]

    def decode(self, ids) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


class TrieEncoder(RankEncoder):
    """Encodes distinct words by a depth-first walk over their trie.

    The encoding of a word is fixed by one state per prefix: the last token of
    that prefix's own encoding. A token is that last token exactly when it is
    a suffix of the prefix and stays apart from the last token of what comes
    before it. States of a shared prefix are found once for all words below.

    Texts are cut into chunks at single spaces, which are always token
    boundaries. Chunks repeat a lot, so most of a text is a dictionary lookup.
    """

    def _prepare(self) -> None:
        self._merged = {pair: t for t, pair in self._halves.items()}
        self._starts = {t[:n] for t in self._id for n in range(1, len(t) + 1)}
        self._text = {i: t for t, i in self._id.items()}
        self._split = regex.compile(SPLIT_PATTERN)
        self._whole = {i for i in self._text if self._is_whole(i)}
        self._apart: dict[int, bool] = {}
        names = "|".join(map(re.escape, self._special))
        self._cut = re.compile(f"({names})" if names else r"(?!)")
        self._irregular = re.compile(r" (?:\s|\Z)")
        self._chunks: dict[str, bytes] = {}

    def _is_whole(self, token: int) -> bool:
        """Whether the merges rebuild the token from its own bytes."""
        halves = self._halves.get(token)
        return not halves or (self._stay_apart(*halves, below=token)
                              and self._is_whole(halves[0]) and self._is_whole(halves[1]))

    def _stay_apart(self, left: int, right: int, below: int = NO_MERGE) -> bool:
        """Whether no merge older than ``below`` joins two neighbouring tokens.

        Runs the merges backwards: at each moment the pieces that touch are a
        suffix of ``left`` and a prefix of ``right``. They join if their merge
        comes before the one that lets either piece grow; among equal merges
        the leftmost happens first.
        """
        limit = below
        while True:
            if self._merged.get((left, right), NO_MERGE) < limit:
                return False
            grown_left, grown_right = self._halves.get(left), self._halves.get(right)
            if not grown_left and not grown_right:
                return True
            if grown_left and (not grown_right or left > right):
                limit, left = left, grown_left[1]
            else:
                limit, right = right + 1, grown_right[0]

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Words as byte strings (one character a byte) -> token ids.

        In sorted order words visit their trie depth first. ``last`` and
        ``first`` hold the states on the path from the root: the last token,
        and where the longest suffix that can still grow into a token starts.
        """
        ids, whole, apart, starts, text = self._id, self._whole, self._apart, self._starts, self._text
        last, first, prev, out = [0], [0], "", {}
        for word in sorted(words):
            depth, shared = 0, min(len(prev), len(word))
            while depth < shared and prev[depth] == word[depth]:
                depth += 1
            del last[depth + 1:], first[depth + 1:]
            begin = first[depth]
            for end in range(depth + 1, len(word) + 1):
                while word[begin:end] not in starts:
                    begin += 1
                first.append(begin)
                for start in range(begin, end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start] << 20 | token
                        ok = apart.get(pair)
                        if ok is None:
                            ok = apart[pair] = (token in whole
                                                and self._stay_apart(last[start], token))
                    else:
                        ok = token in whole
                    if ok:
                        last.append(token)
                        break
            path, end = [], len(word)
            while end:
                path.append(token := last[end])
                end -= len(text[token])
            path.reverse()
            out[word] = array("I", path).tobytes()
            prev = word
        if len(apart) > CACHE_CHUNKS:
            apart.clear()
        return out

    def _cut_chunks(self, text: str) -> list[str]:
        """Cut at each space that a non-space character follows; every chunk
        but the first has lost the space it starts with."""
        parts = text.split(" ")
        if not self._irregular.search(text):
            return parts
        out, chunk = [], parts[:1]
        for p in parts[1:]:
            if p and not p[0].isspace():
                out.append(" ".join(chunk))
                chunk = []
            chunk.append(p)
        return [*out, " ".join(chunk)]

    def encode_bytes(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers;
        null is empty. New words of all the texts share one trie."""
        if len(self._chunks) > CACHE_CHUNKS:
            self._chunks = {}
        known = self._chunks
        split, new = [], set()
        for text in texts:
            parts = []
            for part in self._cut.split(text or ""):
                if part in self._special:
                    parts.append([array("I", [self._special[part]]).tobytes()])
                elif part:
                    head, *rest = self._cut_chunks(part)
                    found = [None, *map(known.get, rest)]
                    gaps = [(i, " " + rest[i - 1] if i else head)
                            for i, x in enumerate(found) if x is None]
                    new.update(c for _, c in gaps)
                    parts.append((found, gaps))
            split.append(parts)
        learned = self._encode_chunks(new)
        for parts in split:
            for k, part in enumerate(parts):
                if isinstance(part, tuple):
                    parts[k], gaps = part
                    for i, chunk in gaps:
                        parts[k][i] = learned[chunk]
        known.update((c[1:], ids) for c, ids in learned.items() if self._cached(c))
        return [b"".join([b"".join(p) for p in parts]) for parts in split]

    @staticmethod
    def _cached(chunk: str) -> bool:
        """Chunks are remembered without the one space they start with."""
        return chunk[:1] == " " and not chunk[1:2].isspace()

    def _encode_chunks(self, chunks: set[str]) -> dict[str, bytes]:
        """Each chunk's token ids as little-endian unsigned 32-bit integers."""
        find = self._split.findall
        split = [[w if w.isascii() else w.encode().decode("latin-1") for w in find(c)]
                 for c in chunks]
        words = self._encode_words({w for ws in split for w in ws}).__getitem__
        return {c: b"".join(map(words, ws)) for c, ws in zip(chunks, split)}


class WordEndEncoder:
    """Encodes texts with a vocabulary that ignores case and white space and
    marks the last character of each word.

    No token crosses a blank, so each chunk between blanks is encoded once and
    remembered. Chunks of printable ASCII go through ranked merges, where the
    mark is one more byte at the word's end; all others go through the
    vocabulary's own library.
    """

    MARK = "\x01"
    # Stands between chunks that are encoded together, as a word of its own.
    BETWEEN = "\x02"
    WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|\x02|[^\s\x02a-z0-9]+")
    END_OF_WORD = "</w>"
    # Longer chunks hardly ever repeat.
    REMEMBERED = 100

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["end_of_word_suffix"] != self.END_OF_WORD:
            raise ValueError(f"{path}: the vocabulary doesn't mark the ends of words")
        self._library = Tokenizer.from_file(path)
        self._special = [t["content"] for t in spec["added_tokens"]]
        table, ranks = _byte_alphabet(), {}
        for token, i in spec["model"]["vocab"].items():
            word = token.removesuffix(self.END_OF_WORD)
            if token not in self._special:
                ranks[(word.translate(table) + self.MARK * (word != token)).encode("latin-1")] = i
        self._ranked = tiktoken.Encoding("words", pat_str=f"[^{self.MARK}]+{self.MARK}",
                                         mergeable_ranks=ranks, special_tokens={})
        self._between = ranks[(self.BETWEEN + self.MARK).encode()]
        self._chunks: dict[str, bytes] = {"": b""}

    def _is_plain(self, text: str) -> bool:
        return text.isascii() and text.isprintable() and not any(s in text for s in self._special)

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Each chunk's token ids as little-endian unsigned 32-bit integers."""
        plain = chunks if self._is_plain("".join(chunks)) else list(filter(self._is_plain, chunks))
        words = self.WORD.findall(self.BETWEEN.join(plain).lower())
        ids = np.array(self._ranked.encode_ordinary(self.MARK.join([*words, ""])), "<u4")
        ends = np.flatnonzero(ids == self._between).tolist()
        data = ids.tobytes()
        out = {c: data[4 * a + 4:4 * b] for c, a, b in zip(plain, [-1, *ends], [*ends, len(ids)])}
        for chunk in set(chunks).difference(out) if plain is not chunks else ():
            ids = self._library.encode(chunk, add_special_tokens=False).ids
            out[chunk] = array("I", ids).tobytes()
        return out

    def encode_bytes(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers;
        null is empty."""
        if len(self._chunks) > CACHE_CHUNKS:
            self._chunks = {"": b""}
        known, out = self._chunks, []
        for text in texts:
            chunks = (text or "").replace("\n", " ").split(" ")
            found = list(map(known.get, chunks))
            gaps = [i for i, ids in enumerate(found) if ids is None]
            if gaps:
                new = self._encode_chunks([chunks[i] for i in gaps])
                for i in gaps:
                    found[i] = new[chunks[i]]
                known.update((c, ids) for c, ids in new.items() if len(c) <= self.REMEMBERED)
            out.append(b"".join(found))
        return out


@lru_cache(maxsize=2)
def word_end_encoder(path: str) -> WordEndEncoder:
    """One encoder per vocabulary file and Python process."""
    return WordEndEncoder(path)


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> RankEncoder:
    """One encoder per vocabulary file and Python process."""
    return RankEncoder(path)


@lru_cache(maxsize=2)
def trie_encoder(path: str) -> TrieEncoder:
    """One encoder per vocabulary file and Python process."""
    return TrieEncoder(path)
