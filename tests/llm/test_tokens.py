"""Encoding and token files against the tokenizers library, and exact round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sirenscope.llm.bpe import PieceCache, TrieEncoder, decode_documents, encode_documents, vocabulary_text
from sirenscope.llm.token_files import END_ID, library_encoder, pack, read_token_files, unpack, write_token_files


def library_ids(documents):
    tokenizer = Tokenizer.from_str(vocabulary_text())
    return tokenizer, {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in documents}


def test_trie_encoding_equals_the_library(docs, documents):
    tokenizer, expected = library_ids(documents)
    found = decode_documents(encode_documents(docs, vocabulary_text()), vocabulary_text()).collect()
    assert {r.doc_id: r.ids for r in found} == expected
    assert {r.doc_id: r.text for r in found} == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}


def test_token_files_keep_order_and_ids(spark, docs, documents, scratch):
    _, expected = library_ids(documents)
    write_token_files(docs, vocabulary_text(), f"{scratch}/tokens")
    start = 0
    for row in read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        assert (row.start, row.ids) == (start, expected[row.doc_id] + [END_ID])
        start += len(row.ids)


def test_packed_ids_of_every_size_come_back():
    ids = np.concatenate([np.arange(70_000), np.full(9, 2**32 - 1), [5, 5, 5]]).astype(np.uint32)
    assert np.array_equal(unpack(*pack(ids), len(ids)), ids)
    assert unpack(*pack(ids[:0]), 0).size == 0


def test_empty_tables(spark, no_docs, scratch):
    assert decode_documents(encode_documents(no_docs, vocabulary_text()), vocabulary_text()).count() == 0
    write_token_files(no_docs, vocabulary_text(), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_words_that_differ_in_case_or_punctuation_are_encoded_once():
    asked = []
    trie = TrieEncoder(vocabulary_text())
    cache = PieceCache(lambda parts: asked.extend(parts) or trie.encode(parts))
    text = "the The THE, the... (the) Été, été) İ, x\u0130.) it's \u023a, 12, <|endoftext|>, the<|endoftext|>"
    starts, ids = cache.encode_texts(pa.array([text, None, text]))
    expected = Tokenizer.from_str(vocabulary_text()).encode(text, add_special_tokens=False).ids
    assert starts.tolist() == [0, len(expected), len(expected), 2 * len(expected)]
    assert ids.tolist() == 2 * expected
    assert asked.count("the") == 1 and not {"The", "THE,", "the..."} & set(asked)


def test_a_large_vocabulary_of_words_is_encoded_once():
    """Made-up words, more than a block of texts has, that come again in later texts."""
    asked, cache = [], library_encoder.__wrapped__(vocabulary_text())
    encode = cache.encode
    cache.encode = lambda parts: asked.append(len(parts)) or encode(parts)
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(150_000)]
    texts = pa.array([" ".join(words)])
    first, again = cache.encode_texts(texts), cache.encode_texts(texts)
    assert np.array_equal(first[1], again[1]) and sum(asked) <= 150_001
