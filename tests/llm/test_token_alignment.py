"""Token alignment against a plain version that looks at every pair of tokens. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from moodstream.llm.token_alignment import align_tokenizers


@pytest.fixture(scope="module")
def by_hand():
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The byte-level decoder of the library itself can't give single bytes, so each byte is looked up by its own token.
    visible = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]
    hidden = [x for x in range(256) if x not in visible]

    def byte_of(c: str) -> int:
        return ord(c) if ord(c) < 256 else hidden[ord(c) - 256]

    def ends(pieces: list[bytes]) -> list[int]:
        return [sum(map(len, pieces[:k + 1])) for k in range(len(pieces))]

    def encode(text: str | None):
        text = text or ""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of(c) for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            return [], [], [], []
        return ids_a, ends(bytes_a), ids_b, ends(bytes_b)

    def measures(texts: list[str | None]) -> list[tuple]:
        encoded = [encode(t) for t in texts]
        links = [[(a, b) for a, x in zip(ia, ea, strict=True) for b, y in zip(ib, eb, strict=True) if x == y] for ia, ea, ib, eb in encoded]
        counts = Counter(pair for own in links for pair in own)
        highest = Counter()
        for (_, b), n in counts.items():
            highest[b] = max(highest[b], n)
        out = []
        for (ia, ea, ib, eb), own in zip(encoded, links, strict=True):
            cuts, groups, last = sorted(set(ea) & set(eb)), [], 0
            for cut in cuts:
                sides = [",".join(str(i) for i, e in zip(ids, es, strict=True) if last < e <= cut) for ids, es in ((ia, ea), (ib, eb))]
                groups.append("|".join(sides))
                last = cut
            out.append((len(ia), len(ib), len(cuts), len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own),
                        sha256(";".join(groups).encode()).hexdigest() if ia else ""))
        return out

    return measures


def test_measures_equal_a_plain_version(spark, by_hand):
    texts = [None, "", " ", "one two", "one two", "One  two\n\tthree  ", "naïve café, 日本 語 \U0001F600", "<s>a</s> <|endoftext|> <0x41>",
             "holds ▁ itself", "\x00\x01", "don't we'll 12345 x86_64 =====", "ﬁ ½ ² é", "a b c d e f g " * 40, "one two three"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, copies string")
    found = {r["doc_id"]: r for r in align_tokenizers(docs).collect()}
    assert [tuple(found[i]["alignment"]) for i in range(len(texts))] == by_hand(texts)
    assert all(r["text"] == texts[i] and r["copies"] == "kept" for i, r in found.items())


def test_a_long_text_has_the_tokens_of_the_whole(spark, by_hand):
    words = ["Alpha", "beta,", "12", "gamma's", " two", "\n", "é", "(x)", "don't", "　", "-", "日本"]
    text = " ".join(words[(i * i + i // 7) % len(words)] for i in range(60_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    own = align_tokenizers(docs).first()["alignment"]
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    assert (own["n_a"], own["n_b"]) == (len(a.encode(" " + text, add_special_tokens=False).ids), len(b.encode(text)))


def test_an_empty_table_and_one_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r["alignment"]) for r in align_tokenizers(docs).collect()} == {(0, 0, 0, 0, 0, 0, "")}
    assert align_tokenizers(docs.where("doc_id > 5")).count() == 0
