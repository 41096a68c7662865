import io
import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from starmart.llm.token_files import PerfectHash, lookup, read_tokens, write_tokens


def test_perfect_hash_gives_each_key_its_own_slot():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.arange(n, dtype=np.int64) * 7 - 100
        assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(n))


def test_files_read_back_as_encoded(spark, documents, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    manifest = write_tokens(documents, path, end_id=2, shards=4)
    whole = Tokenizer.from_file(path)
    texts = sorted((r.doc_id, r.text or "") for r in documents.collect())
    ids = [whole.encode(t, add_special_tokens=False).ids + [2] for _, t in texts]
    starts = np.cumsum([0] + [len(x) for x in ids]).tolist()
    expected = sorted((d, s, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (d, _), s, x in zip(texts, starts, ids)
                      if d not in (305,))
    found = sorted(tuple(r) for r in read_tokens(manifest).collect() if r.doc_id != 305)
    assert found == expected
    wanted = spark.createDataFrame([(3,), (300,), (305,), (999,), (-5,), (None,)], "doc_id long")
    by_key = [(r.doc_id, r.ids) for r in lookup(manifest, wanted).collect()]
    assert sorted(by_key) == sorted((d, x) for (d, _), x in zip(texts, ids) if d in (3, 300, 305))


def test_null_keys_and_no_documents(spark, no_documents, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    assert read_tokens(write_tokens(no_documents, path, end_id=2)).count() == 0
    one = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    assert [(r.doc_id, r.start, r.n_tokens) for r in read_tokens(write_tokens(one, path, end_id=2)).orderBy(
        "start").collect()] == [(None, 0, 3), (1, 3, 1)]


@pytest.mark.parametrize("array", ["prints", "place"])
def test_a_broken_index_is_noticed(spark, tokenizers, array):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    manifest = write_tokens(docs, f"{tokenizers}/word_bpe_49k.json", end_id=2, shards=1)
    system, name = fs.FileSystem.from_uri(manifest.first().path)
    data = system.open_input_file(name).read()
    length = int.from_bytes(data[-8:], "little")
    index = dict(np.load(io.BytesIO(data[-8 - length:-8])))
    index[array] = index[array][::-1]  # deliberately corrupted for this test
    out = io.BytesIO()
    np.savez(out, **index)
    with system.open_output_stream(name) as file:
        file.write(data[:-8 - length] + out.getvalue() + len(out.getvalue()).to_bytes(8, "little"))
    with pytest.raises(Exception, match="does not lead to all its documents"):
        read_tokens(manifest).collect()
