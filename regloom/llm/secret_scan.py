"""Secrets in documents: known shapes, and random strings found by token cost.

A trained vocabulary writes language in few tokens and random strings in many.
A run of key characters with few characters per token is therefore suspect,
unless its shape is that of a digest, a UUID or an identifier made of words.
Words joined to a random string make the whole run cheaper, so that the parts
between them are judged as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.bpe import RankEncoder, default_tokenizer_path, rank_encoder

# Kind, pattern, the group whose length counts, and the least length.
KNOWN = (
    ("assign", re.compile(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                          r"([A-Za-z0-9+/_.=-]+)"), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
ORDER = {kind: i for i, kind in enumerate(["assign", "access", "hex", "random"])}
LEAST = 20
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
DIGEST = re.compile(r"(?i)(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
UUID = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
# Words, numbers and capitals between separators. No part gives back what it
# took, so that the time grows with the length of the run only.
WORD = r"[A-Z]?[a-z]{2,}+|(?>[A-Z]{2,}(?![a-z]))|\d++(?![A-Za-z])"
IDENTIFIER = re.compile(rf"(?:{WORD}|[+/_=-])++")
# Where a run is cut, coarse cuts first: a key can hold separators, and now and
# then a short word between two of them.
CUTS = (re.compile(rf"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{{4}})(?:{WORD})++(?![A-Za-z0-9])"),
        re.compile(rf"(?<![A-Za-z0-9])(?:{WORD})++(?![A-Za-z0-9])"),
        re.compile(r"[+/_=-]+"))
CHARS_PER_TOKEN = 2.2
SPAN = "struct<kind:string,start:long,end:long>"


def _random(run: str, coder: RankEncoder) -> bool:
    """Letters of both cases, or letters and digits, that cost many tokens."""
    mixed = (re.search(r"\d", run) and re.search(r"[A-Za-z]", run)) or \
            (re.search(r"[a-z][A-Z]", run) and re.search(r"[A-Z][a-z]", run))
    if not mixed or DIGEST.fullmatch(run) or UUID.fullmatch(run) or IDENTIFIER.fullmatch(run):
        return False
    return len(run) / (len(coder.encode_bytes([run])[0]) // 4) < CHARS_PER_TOKEN


def _random_parts(text: str, start: int, end: int, coder: RankEncoder, cuts: tuple = CUTS) -> Iterator[tuple[int, int]]:
    """(start, end) of the random strings in a run of key characters: the run
    itself, or else what is random between its words."""
    run = text[start:end]
    if len(run) < LEAST or IDENTIFIER.fullmatch(run):
        return
    if _random(run, coder):
        yield start, end
    elif cuts:
        at = 0
        for a, b in [*(m.span() for m in cuts[0].finditer(run)), (len(run), len(run))]:
            part = run[at:a]
            if len(part) < len(run):
                at += len(part) - len(part.lstrip("+/_=-"))
                part = part.strip("+/_=-")
            yield from _random_parts(text, start + at, start + at + len(part), coder, cuts[1:])
            at = b


def secret_spans(text: str | None, coder: RankEncoder) -> list[tuple[str, int, int]]:
    """(kind, start, end) of a text's secrets in order; null has none."""
    text = text or ""
    spans = [(kind, m.start(), m.end()) for kind, pattern, group, least in KNOWN
             for m in pattern.finditer(text) if len(m[group]) >= least]
    taken, reach = sorted(((a, b) for _, a, b in spans), reverse=True), 0
    for m in RUN.finditer(text):
        at = max(m.start(), reach)
        while taken and taken[-1][0] < m.end():
            a, b = taken.pop()
            spans += [("random", *part) for part in _random_parts(text, at, a, coder)]
            reach = max(reach, b)
            at = max(at, b)
        spans += [("random", *part) for part in _random_parts(text, at, m.end(), coder)]
    return sorted(spans, key=lambda s: (s[1], ORDER[s[0]]))


def find_secrets(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id and spans array<struct<kind, start, end>> of every document.

    Spans count code points, the end is exclusive. Spans of one kind never
    overlap; ``random`` ones overlap no other. Null and empty texts have none.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = rank_encoder(tokenizer_path or default_tokenizer_path())
        for pdf in frames:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t, coder)]
                     for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, spans array<{SPAN}>")


def redact(text: Column, tokenizer_path: str | None = None) -> Column:
    """The text with each secret replaced by ``[secret]``; null stays null."""
    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        coder = rank_encoder(tokenizer_path or default_tokenizer_path())
        out = []
        for t in texts:
            parts, at = [], 0
            for _, a, b in secret_spans(t, coder):
                if b > at:
                    parts += [t[at:a], "[secret]"] if a >= at else []
                    at = b
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pd.Series(out, dtype=object)

    return run(text)
