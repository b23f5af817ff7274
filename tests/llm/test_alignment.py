import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import by_key, documents, prose
from washlane.llm import alignment, shard_sums

MERGES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def shown_bytes():
    """The character that stands for each byte in byte-level vocabularies."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(rest)}


def spans(parts):
    ends = [sum(map(len, parts[:k + 1])) for k in range(len(parts))]
    return list(zip([0, *ends], ends, strict=False))


def by_hand(texts):
    first, second, back = Tokenizer.from_file(MERGES), sentencepiece.SentencePieceProcessor(model_file=PIECES), shown_bytes()
    first.encode_special_tokens = True
    rows, links = {}, {}
    for key, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(back[c] for c in first.id_to_token(n)) for n in a]
        names = [second.id_to_piece(n) for n in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(n) else p.replace("▁", " ").encode() for n, p in zip(b, names, strict=True)]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        at_a, at_b = spans(a_bytes), spans(b_bytes)
        links[key] = Counter((m, n) for m, (s, e) in zip(a, at_a, strict=True) for n, (t, f) in zip(b, at_b, strict=True) if s < f and t < e)
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [(",".join(str(m) for m, (_, e) in zip(a, at_a, strict=True) if low < e <= high) + "|"
                   + ",".join(str(n) for n, (_, f) in zip(b, at_b, strict=True) if low < f <= high))
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        rows[key] = {"n_a": len(a), "n_b": len(b), "n_groups": len(groups), "n_links": links[key].total(),
                     "groups_sha256": hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""}
    held, best = Counter(pair for found in links.values() for pair in found), defaultdict(int)
    for (m, _), n in held.items():
        best[m] = max(best[m], n)
    for key, found in links.items():
        rows[key]["n_best"] = sum(n for pair, n in found.items() if held[pair] == best[pair[0]])
        rows[key]["count_sum"] = sum(n * held[pair] for pair, n in found.items())
    return rows


def test_same_links_and_counts_as_comparing_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(shard_sums, "KEYS_AT_ONCE", 300)
    rng = random.Random(7)
    texts = {k: prose(25, k % 20) for k in range(40)}
    texts |= dict(enumerate([None, "", " ", "  two  spaces ", "tab\tand\nline\r\n", "▁ and a▁b", "<|endoftext|> <s> <unk> </s> <0x41>", "naïve café 你好 🚗  x",
                             "The quick brown fox doesn't jump over 12,345 dogs. " * 3, "\x00\x01", "ﬁ ½ ①", "é", "a" * 300, "\n\n\n", "def f(x):\n    return x"], 100))
    texts |= {k: "".join(rng.choices(["a", "the", " ", "\n", "é", "ing", ".", "  ", "Z9", "漢"], k=40)) for k in range(200, 260)}
    got = by_key(alignment.aligned_texts(documents(spark, texts).repartition(2), MERGES, PIECES))
    want = by_hand(texts)
    assert {k: got[k] for k in want} == want and len(got) == len(want)


def test_repeated_rows_and_empty_tables(spark):
    rows = [tuple(r)[1:] for r in alignment.aligned_texts(documents(spark, [(1, "same words"), (1, "same words")]), MERGES, PIECES).collect()]
    assert rows[0] == rows[1] and rows[0][5] == 2 * rows[0][3]
    assert alignment.aligned_texts(documents(spark, {}), MERGES, PIECES).collect() == []
    assert [r["n_a"] for r in alignment.aligned_texts(documents(spark, {1: None}), MERGES, PIECES).collect()] == [0]
