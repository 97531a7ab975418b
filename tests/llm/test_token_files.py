"""Token files give back what the tokenizer made of each whole text."""


import numpy as np
import pytest
from tokenizers import Tokenizer

from profilekit.llm.range_coder import FrequencyTable, decode_segments, encode_block
from profilekit.llm.token_files import END_ID, VOCABULARY, read_token_files, write_token_files
from profilekit.llm.tokens import encoder, vocabulary
from profilekit.session import run_folder

# Made-up texts with white space and marks at which tokenizers often differ.
TEXTS = ["a  b", "a   b\n\n c", " x ", "\n", "a\n \nb", "it's <|endoftext|> here<|endoftext|>", "!\x1c! \x1c?", "ΑΣ ΣΑΣ. é", "L'ÉCOLE's über,Maß ÿ×÷ µª ''ll 12ab3 don't", "e\u0301te\u0301 x<|y", "", None, "tab\tand\xa0space", "word " * 3000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_as_the_whole_text(name):
    text = vocabulary(name)
    whole, encode = Tokenizer.from_str(text), encoder(text)
    for t in TEXTS:
        assert np.frombuffer(encode(t), "<u4").tolist() == whole.encode(t or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 63, 64, 1000, 70_001])
def test_coded_ids_come_back(n):
    rng = np.random.default_rng(n)
    ids = rng.zipf(1.3, n).clip(max=49_000).astype(np.uint32)
    table = FrequencyTable(*np.unique(ids, return_counts=True))
    block = encode_block(ids, table, lanes=64, checkpoint_steps=100)
    assert decode_segments(block, table).tolist() == ids.tolist()
    if n > 64 * 100:
        assert decode_segments(block, table, range(1, 2)).tolist() == ids[6400:12800].tolist()
        assert len(block) < 2 * n
        damaged = bytearray(block)
        damaged[len(block) // 2] ^= 1
        with pytest.raises(ValueError):
            decode_segments(bytes(damaged), table)


def test_files_hold_documents_in_order(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "again", "y"), (3, "again", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    folder = run_folder(spark, "test")
    write_token_files(docs.repartition(5), folder, vocabulary(VOCABULARY), END_ID, block_ids=50)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    whole, start = Tokenizer.from_str(vocabulary(VOCABULARY)), 0
    want = sorted((-1 if i is None else i, whole.encode(t or "", add_special_tokens=False).ids + [END_ID]) for i, t, _ in rows)
    have = []
    for r in got:
        assert r["start"] == start
        start += len(r["ids"]) // 4
        have.append((-1 if r["doc_id"] is None else r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()))
    assert sorted(have) == want


def test_no_documents(spark):
    folder = run_folder(spark, "test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, vocabulary(VOCABULARY), END_ID)
    assert read_token_files(spark, folder).collect() == []
