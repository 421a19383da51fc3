"""Byte-pair encoding and decoding that shares the work of common word beginnings."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sirenscope.llm.tables import table
from sirenscope.llm.words import UNCHANGED, list_array, slices, split_words

WORD_END = "</w>"
VOCABULARY_FILE = "word_bpe_49k.json"
# Letters below this code point are composed Latin ones, which normalising only lower-cases.
LATIN_END = 0x250
# Always its own piece after letters; an apostrophe may begin a contraction and "<" or ">" a special token.
PUNCTUATION = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
# Letters that stay letters in lower case, and the punctuation after them.
LETTERS_AND_PUNCTUATION = f"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ȳ]+)(?P<punctuation>[{re.escape(PUNCTUATION)}]*)$"
# Distinct parts of words whose encodings a task keeps before it starts afresh; only speed depends on it.
CACHED_PIECES = 150_000
# Text whose words are encoded at once.
SLICE_BYTES = 1 << 20
# Pairs of neighbouring tokens whose merging a task remembers, likewise.
CACHED_PAIRS = 500_000
# What stands before the first token.
NO_TOKEN = (0, -1, "", {})


def vocabulary_text(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the word-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


class Place(dict):
    """The longest end of what was read that begins a token, the tokens that end here, and by letter the places after it."""

    def __init__(self, text: str, tokens: list[tuple], follow: Callable[[str], Place]):
        self.text, self.tokens, self.follow = text, tokens, follow

    def __missing__(self, letter: str) -> Place:
        place = self[letter] = self.follow(self.text + letter)
        return place


class TrieEncoder:
    """Encodes distinct words along the trie they form.

    The BPE encoding of a string is the encoding of a shorter prefix plus one
    last token, so each trie node needs only its last token. Sorted words visit
    the trie depth first: a word keeps the nodes it shares with its predecessor
    and works out the rest. A token can be a node's last one if merging would
    leave it and the token before it apart, which is worked out once per pair.
    """

    def __init__(self, vocabulary: str):
        settings = json.loads(vocabulary)
        library = Tokenizer.from_str(vocabulary)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.ids: dict[str, int] = settings["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in settings["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {"".join(pair): pair for pair in merges}
        self.beginnings = {t[:n] for t in self.ids for n in range(1, len(t) + 1)}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # How single letters of Latin words look in the vocabulary.
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(128, LATIN_END) if chr(c).isalpha()}
        self.right_edge = lru_cache(None)(partial(self._edge, side=1))
        self.left_edge = lru_cache(None)(partial(self._edge, side=0))
        self.reachable = lru_cache(None)(self._reachable)
        self._forget()

    def _forget(self) -> None:
        """Start afresh, without places, tokens and pairs of neighbours met so far."""
        self.pairs, self.places, self.tokens = 0, {}, {}

    def encode(self, words: Sequence[str]) -> list[tuple[int, ...]]:
        """Token ids of each word; words hold no white space."""
        pieces = [(w,) if w.isascii() and w.isalpha() and w.islower() else self._pieces(w) for w in words]
        known = self._encode_pieces({p for parts in pieces for p in parts if isinstance(p, str)})
        whole = lambda parts: tuple(chain.from_iterable(known[p] if isinstance(p, str) else (p,) for p in parts))
        return [known[parts[0]] if len(parts) == 1 and parts[0] in known else whole(parts) for parts in pieces]

    def _pieces(self, word: str) -> list[str | int]:
        """The strings to encode apart from each other; special tokens as their ids."""
        letters = word.rstrip(PUNCTUATION)
        lower = letters.lower()
        if lower.isalpha() and (lower.isascii() or ord(max(lower)) < LATIN_END):
            piece = lower if lower.isascii() else lower.translate(self.letters)
            return [piece, word[len(letters) :]] if len(letters) < len(word) else [piece]
        if "<" in word and self.special and self.special_pattern.search(word):
            parts = [p for p in self.special_pattern.split(word) if p]
            return [x for p in parts for x in ([self.special[p]] if p in self.special else self._pieces(p))]
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(word))]

    def _encode_pieces(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        if self.pairs > CACHED_PAIRS:
            self._forget()
        encoded, previous = {}, ""
        # Of the first n characters: where they lead, and their last token.
        places, nodes = [self._place("")], [NO_TOKEN]
        for piece in sorted(pieces):
            shared = 0
            for mine, other in zip(piece[:-1], previous):
                if mine != other:
                    break
                shared += 1
            del places[shared + 1 :], nodes[shared + 1 :]
            place = places[shared]
            for letter in piece[shared:-1]:
                place = place[letter]
                places.append(place)
                nodes.append(self._last_token(place, nodes))
            size, number, _, _ = self._last_token(place[piece[-1] + WORD_END], nodes)
            found, end = [number], len(piece) - size
            while end:
                size, number, _, _ = nodes[end]
                found.append(number)
                end -= size
            found.reverse()
            encoded[piece] = tuple(found)
            previous = piece[:-1]
        return encoded

    def _place(self, text: str) -> Place:
        """Where ``text`` leads: only its longest end that begins a token matters for what follows."""
        letters = len(text.removesuffix(WORD_END))
        text = next((text[n:] for n in range(letters) if text[n:] in self.beginnings), "")
        if text not in self.places:
            ends = [text[n:] for n in range(len(text.removesuffix(WORD_END)))]
            self.places[text] = Place(text, [self._token(t) for t in ends if t in self.ids], self._place)
        return self.places[text]

    def _token(self, text: str) -> tuple[int, int, str, dict[str, bool]]:
        """A token's letters, id and text, and the tokens before it that it was tried with."""
        if text not in self.tokens:
            self.tokens[text] = (len(text.removesuffix(WORD_END)), self.ids[text], text, {})
        return self.tokens[text]

    def _last_token(self, place: Place, nodes: list[tuple]) -> tuple:
        """The last token of what led to ``place``, whose shorter beginnings end in ``nodes``."""
        for token in place.tokens:
            size, _, text, tried = token
            before = nodes[-size][2]
            fits = tried.get(before)
            if fits is None:
                fits = tried[before] = self.reachable(text) and (not before or self._stay_apart(before, text, len(self.ranks)))
                self.pairs += 1
            if fits:
                return token
        raise ValueError(f"no token ends {place.text!r}")

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """Tokens that stand at one end of ``token`` while it is merged, and the merge that takes each away."""
        edge, taken = [], len(self.ranks)
        while True:
            edge.append((token, taken))
            if token not in self.parts:
                return edge
            taken = self.ranks[self.parts[token]]
            token = self.parts[token][side]

    def _stay_apart(self, left: str, right: str, until: int) -> bool:
        """Whether no merge before ``until`` joins the end of ``left`` with the start of ``right``.

        Of equal merges the leftmost comes first.
        """
        for a, a_taken in self.right_edge(left):
            for b, b_taken in self.left_edge(right):
                rank = self.ranks.get((a, b))
                if rank is not None and rank < until and rank < a_taken and rank <= b_taken:
                    return False
        return True

    def _reachable(self, token: str) -> bool:
        """Whether merging the token's characters gives the token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.reachable(left) and self.reachable(right) and self._stay_apart(left, right, self.ranks[left, right])


class PieceCache:
    """Encodes texts part by part of their words, and remembers up to about ``most`` parts.

    Most words are letters with punctuation after them, and many differ only in
    case or in what follows, so letters and punctuation are encoded apart.
    """

    def __init__(self, encode: Callable[[Sequence[str]], list[Sequence[int]]], most: int = CACHED_PIECES):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.places, self.sizes, self.ids = {"": 0}, np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, parts: list[str]) -> None:
        new = [p for p in parts if p not in self.places]
        encodings = self.encode(new)
        sizes = np.fromiter(map(len, encodings), np.int64, len(new))
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encodings), np.uint32, int(sizes.sum()))])

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and where each text starts."""
        if len(self.places) > self.most:
            self._forget()
        starts, words = split_words(texts, UNCHANGED)
        words = words.dictionary_encode()
        found = pc.extract_regex(words.dictionary, LETTERS_AND_PUNCTUATION)
        plain = found.is_valid()
        halves = [pc.if_else(plain, pc.ascii_lower(found.field(0)), words.dictionary), pc.if_else(plain, found.field(1), "")]
        parts = pa.concat_arrays(halves).dictionary_encode()
        names = parts.dictionary.to_pylist()
        self._learn(names)
        places = np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))[parts.indices.to_numpy()]
        # Both parts of every word, one after the other.
        places = places.reshape(2, -1).T[words.indices.to_numpy()].ravel()
        lengths = self.sizes[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        first = (np.cumsum(self.sizes) - self.sizes)[places]
        return ends[2 * starts], self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], lengths)]


@lru_cache(1)
def trie_encoder(vocabulary: str) -> PieceCache:
    """The encoder that all tasks of a Python worker share."""
    return PieceCache(TrieEncoder(vocabulary).encode)


class Decoder:
    """Turns ids back into text: the tokens' strings with a space between them."""

    def __init__(self, vocabulary: str):
        library = Tokenizer.from_str(vocabulary)
        if library.decoder is not None:
            raise ValueError("only vocabularies without a decoder of their own can be decoded")
        strings = np.full(max(library.get_vocab().values()) + 1, None, object)
        for string, i in library.get_vocab().items():
            strings[i] = string
        self.strings = pa.array(strings, pa.string())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each row's ids; null ids have an empty one."""
        ids = ids.fill_null([])
        strings = self.strings.take(ids.flatten())
        if strings.null_count:
            raise ValueError("some ids are not in the vocabulary")
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        return pc.binary_join(list_array(ends, strings), " ")


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the token ``ids`` of each row's whole text; null and empty texts have no ids.

    Rows keep their number; repeated keys and other columns do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(shared.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            starts, ids = encoder.encode_texts(batch.column("text"))
            yield pa.record_batch([batch.column("key"), list_array(starts, ids.astype(np.int32))], ["key", "ids"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and the ``text`` the ids stand for; null ids decode to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part.column("key"), part.column("ids"), decoder.decode(part.column("ids"))], ["key", "ids", "text"])

    rows = encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, text string").withColumnRenamed("key", key)


def token_digests(decoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row: number of tokens, and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(row.values, "<u4") for row in batch.column("ids")]
            yield pa.record_batch(
                [
                    batch.column("key"),
                    pa.array([len(r) for r in rows], pa.int64()),
                    pa.array([hashlib.sha256(r.tobytes()).hexdigest() for r in rows], pa.string()),
                    pa.array([hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in batch.column("text")], pa.string()),
                ],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = decoded.select(decoded[key].alias("key"), "ids", "text")
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    vocabulary = vocabulary_text()
    encoded = encode_documents(table(spark, data_dir, "documents"), vocabulary)
    return token_digests(decode_documents(encoded, vocabulary))
