"""Pieces of texts and their values, on small texts made up here."""

import os
import random

import pytest
from tokenizers import Tokenizer

from wattlens.llm import pieces
from wattlens.llm.token_counts import TokenCounter, vocabulary_file
from wattlens.llm.token_files import _Encoder


def test_known_words_are_not_asked_for_again_beside_marks_and_line_ends():
    asked = []

    def sizes(texts):
        asked.extend(texts)
        return [len(text) for text in texts]

    memory = pieces.PieceMemory(sizes, sizes, [])
    list(memory.values(["a word stands here . , \n", "Here", ".", ",", "\n"]))
    asked.clear()
    text = "a word, here. word.\nHere stands"
    assert [first + sum(others) for first, others in memory.values([text])] == [len(text) - text.count(" ")]
    assert asked == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_equal_to_the_library_on_whole_texts(monkeypatch):
    monkeypatch.setattr(pieces, "MAX_PIECES", 60)
    path = vocabulary_file("byte_bpe_50k.json")
    library, encoder, counter = Tokenizer.from_file(path), _Encoder(path), TokenCounter(path)
    rng = random.Random(3)
    parts = ["word", "It's", "été", "x2", "½", "日本", "ʼn", "a_b", "<|endoftext|>", ".", ",", "...", "?!", "'s", ")", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "\x1c"]
    for _ in range(40):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(20)]
        whole = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [len(ids) // 4 for ids in encoder.encode(texts)] == list(map(len, whole)) == counter.count(texts)
        assert list(encoder.encode(texts)) == [b"".join(i.to_bytes(4, "little") for i in ids) for ids in whole]
