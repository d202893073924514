"""Texts here are made up for the tests."""
import os
import random

import sentencepiece
from groundwork.llm import sentence_pieces as P

PATH = os.path.join(os.environ["TOKENIZER_DIR"], P.MODEL)
ODD = [None, "", " ", "    ", " a  b\n\tcé ﬁ Å x ", "日本語 🙂", "▁x", "<s> </s> <0x0A>", "aaaaaaa" * 60,
       "x\r\n\n\ny ", "=" * 90, "the The THE, don't"]


def test_equal_to_the_library(spark):
    rng = random.Random(6)
    parts = ["the", "tion", "é", "ing", "1", ".", " ", "  ", "\n", "ß", "über", "com", "A"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(200)) for _ in range(30)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    encoded = P.encode_texts(df, PATH, check=True)
    out = {r.doc_id: r for r in encoded.collect()}
    back = {r.doc_id: r.text for r in P.decode_texts(encoded, PATH).collect()}
    for i, t, _ in rows:
        assert out[i].ids == library.encode(t or ""), t
        assert out[i].n_pieces == len(out[i].ids)
        assert back[i] == (t or "").replace("▁", " ")
        assert out[i].restored == ("▁" not in (t or ""))
    assert P.encode_texts(df.limit(0), PATH).count() == 0


def test_joined_words_equal_merged_words(spark):
    pieces = P.load_pieces(PATH)
    rng = random.Random(8)
    letters = "etaoinshrdlu"
    words = {" " * rng.randrange(3) + "".join(rng.choice(letters) for _ in range(rng.randrange(1, 14)))
             for _ in range(800)} | {" " + p for p in list(pieces.places)[2000:2600] if " " not in p}
    found = P.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()
    assert len(found) > 0.5 * len(words)
    assert all(tuple(r.ids) == pieces.encode_word(r.word) for r in found)
