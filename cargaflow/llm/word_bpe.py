"""Encoding of whole texts with a word-level BPE vocabulary, and back.

The vocabulary is a ``tokenizers`` JSON file whose BPE closes every word with an end mark (``</w>``).
Texts repeat their words, so each distinct word is encoded once per Python worker. New words of a batch go
into a trie; a depth-first walk carries, for every prefix, the last token of the prefix's encoding. That
token is unique, and the rest of the encoding is that of the shorter prefix, so shared beginnings are
encoded once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargaflow.session import ship_package

END = "</w>"
#: The vocabulary's word pattern for lower-case text below U+0180: contractions, letters, single digits,
#: runs of other characters.
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ſ]+|[0-9²³¹¼½¾]|[^ a-z0-9ªµºß-öø-ſ²³¹¼½¾]+")
#: Distinct words in each of the two generations that a Python worker keeps.
KEPT_WORDS = 500_000
NEVER = 1 << 30

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class WordEncoder:
    """Token ids of texts, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    Control strings of the vocabulary that stand in a text become their own ids, as in the library.
    ``decode`` equals ``Tokenizer.decode(ids, skip_special_tokens=False)`` of vocabularies without a decoder
    of their own: the tokens' names with spaces between.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        added = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self.special = {t: i.to_bytes(4, "little") for t, i in added.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.codes = {t: i.to_bytes(4, "little") for t, i in model["vocab"].items()}
        self.names = {i: t for t, i in [*model["vocab"].items(), *added.items()]}
        self.bytes = dict(enumerate(_byte_letters()))
        self.ranks: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(model["merges"]):
            pair = tuple(merge.split(" ") if isinstance(merge, str) else merge)
            self.ranks[pair] = rank
            self.halves.setdefault("".join(pair), pair)
        #: Lengths of the tokens that end in the same two characters, longest first.
        lengths = defaultdict(set)
        for token in self.codes:
            body = token.removesuffix(END) if len(token) > len(END) else token
            if len(body) > 1:
                lengths[body[-2:] + token[len(body) :]].add(len(body))
        self.lengths = {k: sorted(v, reverse=True) for k, v in lengths.items()}
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known = dict(self.special)
        self.stable: dict[tuple[str, str], bool] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end in it; a null text is empty."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        seen = words.flatten().dictionary_encode()
        codes = pa.array(self.learn(seen.dictionary.to_pylist()), pa.binary()).take(seen.indices)
        ends = np.frombuffer(codes.buffers()[1], np.int32, len(codes) + 1)
        ids = np.frombuffer(codes.buffers()[2] or b"", "<u4", ends[-1] // 4)
        return ids, ends[words.offsets.to_numpy()] // 4

    def decode(self, ids: np.ndarray) -> str:
        return " ".join([self.names[i] for i in ids.tolist()])

    def learn(self, words: list[str]) -> list[bytes]:
        """The encodings of distinct words, made now for those not known yet."""
        if len(self.ids) > KEPT_WORDS:
            self.ids, self.older = {}, self.ids
        if len(self.known) > KEPT_WORDS:
            self.known = dict(self.special)
        if len(self.stable) > KEPT_WORDS:
            self.stable.clear()
        ids, older, known = self.ids, self.older, self.known
        pieces = {}
        for word in words:
            if word not in ids:
                if word in older:
                    ids[word] = older[word]
                else:
                    pieces[word] = self.pieces(word)
        known |= self.encode_pieces({p for own in pieces.values() for p in own if p not in known})
        for word, own in pieces.items():
            ids[word] = known[own[0]] if len(own) == 1 else b"".join([known[p] for p in own])
        return [ids[w] for w in words]

    def pieces(self, word: str) -> list[str]:
        """The vocabulary's own words in a run of text without spaces, in its byte alphabet."""
        if "<|" in word and self.split_special and self.split_special.search(word):
            parts = filter(None, self.split_special.split(word))
            return [p for part in parts for p in ([part] if part in self.special else self.pieces(part))]
        if word.isalpha() and word.isascii():
            return [word.lower()]
        if word.isprintable() and max(word, default="") < "ƀ":
            found = LATIN_PIECES.findall(word.lower())
            return found if word.isascii() else [p.encode().decode("latin-1").translate(self.bytes) for p in found]
        return [p for p, _ in self.split(self.normalize(word))]

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each piece, by a depth-first walk over the trie of all pieces.

        Sorted order is the depth-first order of the trie: what a piece shares with the one before it is
        the part of the path that the walk has not left. ``last`` holds the last token of each prefix on
        the path, ``code`` the prefix's ids.
        """
        codes, lengths, stable, fits = self.codes, self.lengths, self.stable, self.fits
        out: dict[str, bytes] = {}
        last, code, before = [""], [b""], ""
        for piece in sorted(pieces):
            n = len(piece)
            shared, most = 0, min(n - 1, len(before))
            while shared < most and piece[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], code[shared + 1 :]
            for end in range(shared + 1, n + 1):
                close = END if end == n else ""
                for length in lengths.get(piece[end - 2 : end] + close, ()) if end > 1 else ():
                    start = end - length
                    if start >= 0 and (token := piece[start:end] + close) in codes:
                        if not start:
                            break
                        pair = last[start], token
                        if stable[pair] if pair in stable else fits(*pair):
                            break
                else:
                    start, token = end - 1, piece[end - 1] + close
                last.append(token)
                code.append(code[start] + codes[token])
            out[piece] = code[n]
            last.pop()  # the state with the end mark belongs to this piece alone
            code.pop()
            before = piece[: n - 1]
        return out

    def fits(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when their joint text is encoded.

        Follows the two parts that meet at the border while both tokens are built up: they merge if their
        own merge comes before the next one on either side.
        """
        a, b = self.rim(left, 1), self.rim(right, 0)
        i = j = 0
        while True:
            across, grow_a, grow_b = self.ranks.get((a[i][0], b[j][0]), NEVER), a[i][1], b[j][1]
            if across < grow_a and across <= grow_b and across != NEVER:
                self.stable[left, right] = False
                return False
            if grow_a == grow_b == NEVER:
                self.stable[left, right] = True
                return True
            if grow_a <= grow_b:
                i += 1
            else:
                j += 1

    @lru_cache(maxsize=200_000)  # twice the vocabulary's tokens
    def rim(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts at one end of a token from the first character on, each with the rank of its next merge."""
        parts, grows = [], NEVER
        while True:
            parts.append((token, grows))
            if token not in self.halves:
                return parts[::-1]
            grows = self.ranks[self.halves[token]]
            token = self.halves[token][side]


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return WordEncoder(path)


def text_slices(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in runs of about ``most`` bytes, so that what is made of a run stays small."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes every whole text and decodes it again.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns for each row ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (ids as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (UTF-8), both in
    lower-case hex. A null or empty text has no tokens; repeated rows give repeated results; an empty table
    gives an empty one. ``vocabulary`` is a path that every executor can read.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in text_slices(batches):
            ids, bounds = words.encode(batch.column("text"))
            own = [ids[a:b] for a, b in pairwise(bounds)]
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(bounds), pa.int64()),
                pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in own], pa.string()),
                pa.array([hashlib.sha256(words.decode(x).encode()).hexdigest() for x in own], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)
