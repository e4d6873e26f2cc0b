"""Piece encoding against the sentencepiece library, places in the source included."""

from __future__ import annotations

import os
import random
import re

import pytest
import sentencepiece

from ripplestat.llm import sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def coder():
    return sentence_pieces.PieceCoder(sentence_pieces.read_model(MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_pieces_and_their_places_equal_the_library(coder, library):
    rng = random.Random(3)
    texts = ["", " ", "  a  b ", "\n\na\tb", "﷽ ﬁ Ａ", "a</s>b<s><unk>", "🎉​", "a\x00b", "▁a", " ▁ ▁▁a", " " * 300 + "x",
             "x" * 900, "the" * 70, *("".join(rng.choices("abcdeth  ion.é日本語\n\t▁🎉", k=rng.choice([3, 20, 150]))) for _ in range(500))]
    for text in texts:
        end = len(text.encode())
        want = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert coder.encode(text) == [*want, (coder.end_id, end, end)], text


def test_any_ids_decode_as_in_the_library(coder, library):
    rng = random.Random(4)
    for _ in range(1000):
        ids = [rng.choice([0, 1, 2, *range(3, 259), 13, 28705, 259, rng.randrange(32_000)]) for _ in range(rng.randrange(8))]
        assert coder.decode(ids) == library.decode(ids), ids


def test_longest_prefixes_of_a_compiled_map_are_replaced():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    table = sentence_pieces.CharacterMap(dict(sentence_pieces._fields(rules.serialized_normalizer_spec()))[2])
    rng = random.Random(5)
    letters = [chr(i) for i in range(1, 0x30000) if not 0xD800 <= i < 0xE000]
    for _ in range(500):
        text = "|" + "a".join(rng.choices(letters, k=12)) + "|"
        replaced, places = table.apply(text)
        # The library also joins white space; that is not the map's work.
        assert re.sub(" +", " ", replaced) == rules.Normalize(text).lstrip("▁").replace("▁", " ")
        assert len(places) == len(replaced) + 1 and places[0] == 0 and places[-1] == len(text.encode())
    # One ligature gives three letters that all stem from its first byte.
    replaced, places = table.apply("aﬃb")
    assert replaced == "affib" and places.tolist() == [0, 1, 1, 1, 4, 5]


def test_documents_with_odd_rows(spark, library):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "Grüße an  alle", "x"), (4, "Grüße an  alle", "x"), (None, "a", None),
            (5, "long " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    model = sentence_pieces.read_model(MODEL)
    found = sentence_pieces.encode_documents(spark, docs, model).collect()
    assert sorted((r.doc_id or 0, r.ids, r.decoded) for r in found) == sorted(
        (i or 0, library.encode(t or "", add_eos=True), t or "") for i, t, _ in rows)
    greeting = next(r for r in found if r.doc_id == 4)
    source = "Grüße an  alle".encode()
    assert b"".join(source[a:b] for a, b in zip(greeting.begins, greeting.ends)) == source
    assert sentence_pieces.encode_documents(spark, docs.limit(0), model, digests=True).collect() == []
