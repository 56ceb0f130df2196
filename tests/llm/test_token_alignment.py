"""Aligned tokens equal those found by encoding each text as a whole."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shortfall.llm import token_alignment
from shortfall.llm.bpe import printable_bytes
from shortfall.llm.token_alignment import align_tokens

TEXTS = [
    "The pallet is late, and the crew isn't ready.", "  two blanks before", "blank after ", "a  b   c", "x", " ", "\n\n",
    "é à ▁ b", "日本語　テキスト 日本", "<|endoftext|> is <s> plain text", "don't  stop\n\n now \t x ", "́ x   y", "🙂 🙂🙂 a\x00b",
    "12 345 ... -- !!\r\n", "", None, "The pallet is late, and the crew isn't ready.", "la la la " * 40,
]


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    to_byte = printable_bytes()
    docs = []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        tokens_a = [bytes(to_byte[c] for c in a_side.id_to_token(k)) for k in a]
        tokens_b = [bytes([int(p[3:5], 16)]) if b_side.is_byte(k) else p.replace("▁", " ").encode()
                    for k, p in ((k, b_side.id_to_piece(k)) for k in b)]
        if not text or b"".join(tokens_a) != b"".join(tokens_b) or b"".join(tokens_a) != (" " + text).encode():
            docs.append((0, 0, [], ""))
            continue
        groups, links, i, j, own_a, own_b, end_a, end_b = [], [], 0, 0, [], [], 0, 0
        while i < len(a) or j < len(b):
            if end_a <= end_b and i < len(a) and (end_a < end_b or not own_a):
                end_a += len(tokens_a[i])
                own_a.append(a[i])
                i += 1
            else:
                end_b += len(tokens_b[j])
                own_b.append(b[j])
                j += 1
            if end_a == end_b:
                links.append((own_a[-1], own_b[-1]))
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                own_a, own_b = [], []
        docs.append((len(a), len(b), links, ";".join(groups)))
    count = Counter(x for d in docs for x in d[2])
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(a, b, len(links), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), groups)
            for a, b, links, groups in docs]


@pytest.mark.parametrize("stretch", [None, 16])
def test_alignment_equals_whole_texts(spark, monkeypatch, stretch):
    if stretch:
        monkeypatch.setattr(token_alignment, "STRETCH_BYTES", stretch)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    paths = [f"{os.environ['TOKENIZER_DIR']}/{f}" for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    want = expected(TEXTS)
    assert [tuple(r)[1:] for r in align_tokens(docs, *paths).orderBy("doc_id").collect()] == want
    digests = [r["groups"] for r in align_tokens(docs, *paths, digests=True).orderBy("doc_id").collect()]
    assert digests == [sha256(w[-1].encode()).hexdigest() if w[-1] else "" for w in want]
    assert align_tokens(docs.limit(0), *paths).count() == 0
