import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, prose
from washlane.llm import token_files

TEXTS = {3: "Hello, world! It's 12:30... don't", 1: None, 2: "", 9: "\x1c odd   spaces here​there \x85next", 4: prose(5000, 1), 5: "ÉTÉ ñandú ßtraße 東京 🚗🚗 </w>",
         6: "A" * 3000, 7: "a.b,c;d e!!! *** <|endoftext|> $$$ x|y", 8: (prose(40, 2) + ".\n") * 60, 10: "İstanbul ǅ ﬁne K Å"}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_files.tokenizer_path("word_bpe_49k.json"))


def test_written_ids_read_back_in_order(spark, scratch_dir, tokenizer, monkeypatch):
    folder = f"{scratch_dir}/tokens"
    token_files.write_token_files(documents(spark, TEXTS), folder, token_files.tokenizer_path("word_bpe_49k.json"))
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, doc in zip(got, sorted(TEXTS), strict=True):
        ids = np.array([*tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        assert row["doc_id"] == doc
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids.tolist(), doc
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_single_words_are_encoded_as_by_the_tokenizer(tokenizer):
    encoder = token_files.WordEncoder(tokenizer.to_str())
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha()]
    words = [*letters, *(a + "a" + b for a, b in zip(letters, reversed(letters), strict=True)), *(a + "." for a in letters), "Straßen,", "été!!", "ÀÍÐ"]
    for word in words:
        assert np.frombuffer(encoder.encode(word), np.uint32).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 40), 100), rng.integers(0, 900, 5000), np.zeros(3000, int)])
    symbols, rules = token_files.compress(ids, 1000)
    assert len(symbols) < len(ids) / 2
    assert token_files.expand(symbols, rules, 1000).tolist() == ids.tolist()
    lengths = token_files.expansion_lengths(rules, 1000)
    assert all(len(token_files.expand(np.array([1000 + k]), rules, 1000)) == n for k, n in enumerate(lengths))
    shard = {"vocabulary": 1000, "symbols": symbols.astype(np.uint16).tobytes(), "rules": rules.astype(np.uint32).tobytes(),
             "lengths": lengths.astype(np.uint32).tobytes()}
    for start, stop in [(0, 1), (0, len(ids)), (17, 17), (3990, 4100), (len(ids) - 1, len(ids)), *rng.integers(0, 12000, (50, 2))]:
        start, stop = sorted((int(start), int(stop)))
        assert token_files.decode_range(shard, start, stop).tolist() == ids[start:stop].tolist()


def test_odd_tables(spark, scratch_dir):
    path = token_files.tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(documents(spark, {}), f"{scratch_dir}/none", path)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    token_files.write_token_files(documents(spark, [(2, "b c"), (2, "b c"), (None, "a")]), f"{scratch_dir}/twice", path)
    got = token_files.read_token_files(spark, f"{scratch_dir}/twice").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in got] == [(None, 0, 2), (2, 2, 3), (2, 5, 3)]
