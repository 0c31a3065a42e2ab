"""Token ids of whole texts equal the tokenizer's own."""

from __future__ import annotations

import os
import random

import numpy as np

from tidemark.llm.packing import WordEncoder


def test_ids_equal_the_tokenizers(spark):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [
        "a <|ENDOFTEXT|> b", "a <|endoftext|> b<|startoftext|>C <| |>", "", " \t\n", "Don't WE'LL they're '' 's 'S ''ve x'y",
        "ÉTÉ été Ångström Straße STRASSE ÷ × ÿ þ Ð", "é Éa ́x Σίσυφος ΟΔΟΣ İstanbul ǅ", "日本語 テキスト 1234 ５６ ½ a1b2",
        "a b c\u0085d\x1ce\x00f", "### thner$$$ | !!!??? -- 'tis --'s", "😀👍🏽 naïve…“quoted” l’été",
    ]
    draw = random.Random(2)
    marks = ["a", "B", "'", "s", "T", ".", "é", "É", "ß", "1", "<", "|", ">", " ", "\n", "-", "µ", "ª", "º", "\xad", "«", "ll", "re", "D"]
    texts += ["".join(draw.choices(marks, k=draw.randint(1, 40))) for _ in range(4_000)]
    got = [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode([t.encode() for t in texts])]
    want = [[*e.ids, 1] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, g, w in zip(texts, got, want) if g != w] == []
