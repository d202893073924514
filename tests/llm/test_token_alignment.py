"""Token alignment against the two libraries and a plain loop. Texts are made up for the tests."""
import os
import random
from collections import Counter

import pytest
from groundwork.llm import token_alignment as A
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (A.BYTE_LEVEL, A.PIECES)]
ODD = [None, "", " ", "a", "  two  blanks ", "tab\t and\n \nlines\r\n", "it's we'll", "ﬁ Å é 日本語 🙂🙂",
       "<|endoftext|> <s> </s> <unk> <0x41>", "low▁line", "a b  c \x1c d\x85e", "x" * 3000,
       "1234 5,6.7 ..., !!", "end ", "\x00 nul"]


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=PATHS[1])


def _plain(libraries, text):
    """Groups and linked id pairs of one text, from whole-text encoding and all pairs of ranges."""
    a, b = libraries
    raw = (" " + (text or "")).encode()
    if not text:
        return [], []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    names_b = [bytes([int(b.id_to_piece(k)[3:-1], 16)]) if b.is_byte(k)
               else b.id_to_piece(k).replace("▁", " ").encode() for k in ids_b]
    if b"".join(names_b) != raw:
        return [], []
    names_a = [A._byte_level(PATHS[0])[1][k] for k in ids_a]
    assert b"".join(names_a) == raw

    def ranges(ids, names):
        at, out = 0, []
        for k, name in zip(ids, names, strict=True):
            out.append((k, at, at + len(name)))
            at += len(name)
        return out

    left, right = ranges(ids_a, names_a), ranges(ids_b, names_b)
    links = [(x[0], y[0]) for x in left for y in right if x[1] < y[2] and y[1] < x[2]]
    cuts = sorted({x[2] for x in left} & {y[2] for y in right})
    groups = [([x[0] for x in left if lo < x[2] <= hi], [y[0] for y in right if lo < y[2] <= hi])
              for lo, hi in zip([0, *cuts], cuts, strict=False)]
    return groups, links


@pytest.mark.parametrize("held", [10, 2_000_000])
def test_alignment_equals_a_plain_loop(spark, libraries, held):
    rng = random.Random(5)
    pool = ["sewer", "Straßenbau,", "42", "antidisestablishment", "été", "the", "xqzj", "\n", ""]
    texts = ODD + [" ".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [texts[-1], " ".join(rng.choices(pool, k=900))]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(3)
    found = {r["doc_id"]: r.asDict() for r in A.align_tokens(df, *PATHS, held).collect()}
    plain = [_plain(libraries, t) for t in texts]
    counts = Counter(x for _, links in plain for x in links)
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(n, top.get(b, 0))
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(plain):
        assert found[i] == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups), "n_links": len(links),
            "groups": ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups),
            "n_best": sum(counts[x] == top[x[1]] for x in links),
            "count_sum": sum(counts[x] for x in links)}, texts[i]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert A.align_tokens(none, *PATHS).count() == 0
