"""Byte-pair encoding and decoding of whole texts by prefix-sharing trie traversal.

The last token of a word's prefix depends only on the tokens before it: it is
the one token that ends the prefix and stays apart from the last token of what
precedes it when the two are merged on their own.  The distinct words of a
batch are visited as a trie, depth first (sorted words are that order), so the
last tokens of a prefix shared by many words are worked out once.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.common import bound_batches, read

# Functions travel to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How this kind of tokenizer cuts normalised text into words.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words whose encodings a worker keeps from one batch to the next, and characters encoded at once.
KEPT_WORDS = 700_000
BATCH_CHARS = 4_000_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of a word-level BPE vocabulary with an end-of-word mark.

    ``spec`` is the text of a tokenizer file with NFC, white-space and
    lower-case normalisation, no decoder, and special tokens that are matched in the raw text.
    """

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(a, b): k for k, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        names = {i: t for t, i in (self.ids | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.longest = max(len(t.removesuffix(self.end)) for t in self.ids)
        self.letters = byte_letters()
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _merged(self, token: str) -> list[str]:
        """Merge the letters of a short string by rank, the plain way."""
        closed = token.endswith(self.end) and token != self.end
        parts = list(token.removesuffix(self.end) if closed else token)
        if closed:
            parts[-1] += self.end
        while len(parts) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(parts, parts[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] == len(self.rank):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stays_apart(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.apart:
            self.apart[pair] = self._merged(left + right) == ([left, right] if left else [right])
        return self.apart[pair]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Visit the trie of ``pieces``; ``before[n]`` is the last token of the first n letters of the current path."""
        letters, ids, apart, longest, out = self.letters, self.ids, self.apart, self.longest, {}
        plain = str.isascii
        spelled = sorted((p if plain(p) and p.isprintable() else "".join([letters[b] for b in p.encode()]), p) for p in pieces)
        before, path = [""], ""
        for word, piece in spelled:
            n = len(word)
            shared = min(len(path), n - 1)
            while path[:shared] != word[:shared]:
                shared -= 1
            del before[shared + 1 :]
            for end in range(shared + 1, n + 1):
                mark = self.end if end == n else ""
                for start in range(max(0, end - longest), end):
                    token = word[start:end] + mark
                    if token in ids:
                        pair = (before[start], token)
                        fits = apart.get(pair)
                        if fits is None:
                            fits = self._stays_apart(*pair)
                        if fits:
                            break
                else:
                    raise ValueError(f"no token ends {word[:end]!r}")
                before.append(token)
            path = word[: n - 1]
            token = before.pop()
            tokens, at = [ids[token]], n - len(token) + len(self.end)
            while at:
                token = before[at]
                tokens.append(ids[token])
                at -= len(token)
            tokens.reverse()
            out[piece] = array("i", tokens).tobytes()
        return out

    def _pieces(self, word: str) -> list[str]:
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        word = word.lower()
        return [word] if word.isalpha() else PIECE.findall(word)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; '' has none."""
        for s in self.special:
            texts = [t.replace(s, f" {s} ") if s in t else t for t in texts]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > KEPT_WORDS:
            self.words = {}
        cut = {w: self._pieces(w) for w in set().union(*split).difference(self.words)}
        found = self._encode_pieces({p for ps in cut.values() for p in ps})
        self.words.update((w, found[ps[0]] if len(ps) == 1 else b"".join([found[p] for p in ps])) for w, ps in cut.items())
        self.words.update((s, array("i", [i]).tobytes()) for s, i in self.special.items())
        return [np.frombuffer(b"".join(map(self.words.__getitem__, ws)), np.int32) for ws in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by spaces, as a tokenizer without a decoder gives them."""
        return " ".join([self.names[i] for i in ids.tolist()])


def _encoder(spec: str) -> WordBpe:
    """One encoder per worker process, kept in ``sys``: functions sent by value start with new globals in each task."""
    kept = vars(sys).setdefault("_word_bpe", {})
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in kept:
        kept.clear()
        kept[key] = WordBpe(spec)
    return kept[key]


def _slices(texts: pd.Series) -> Iterator[slice]:
    """Consecutive slices of about ``BATCH_CHARS`` characters."""
    ends = (texts.str.len().cumsum() // BATCH_CHARS).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def with_encoding(docs: DataFrame, tokenizer_file: str, columns: str, describe: Callable) -> DataFrame:
    """Add columns computed from each text's encoding.

    ``columns`` is their schema and ``describe(encoder, ids)`` their values.  NULL texts count as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, some megabytes
    bound_batches(docs)
    names = [c.split()[0] for c in columns.split(",")]
    docs = docs.drop(*names)
    kept = docs.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(spec.value)
        for batch in batches:
            texts = batch["text"].fillna("")
            for part in _slices(texts):
                rows = [describe(encoder, ids) for ids in encoder.encode(texts.iloc[part].tolist())]
                yield pd.concat(
                    [batch.iloc[part].reset_index(drop=True), pd.DataFrame(rows, columns=names, dtype=object)], axis=1
                )[[*kept, *names]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInPandas(run, f"{schema}, {columns}")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text read back from them."""
    return with_encoding(
        docs, tokenizer_file, "token_ids array<int>, decoded string", lambda encoder, ids: (ids, encoder.decode(ids))
    )


def _digests(encoder: WordBpe, ids: np.ndarray) -> tuple[int, str, str]:
    def sha(s: str) -> str:
        return hashlib.sha256(s.encode()).hexdigest()

    return len(ids), sha(" ".join(map(str, ids.tolist()))), sha(encoder.decode(ids))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_encoding(docs, path, columns, _digests).drop("text")
