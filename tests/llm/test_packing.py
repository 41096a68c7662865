import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.encoding import OTHER_WHITE, Encoder
from starmart.llm.packing import pack, plan_slots, sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_the_whole_text_does(tokenizers, name):
    rng = random.Random(1)  # random strings, made up to hit every kind of white space and sign
    letters = list("abcXYZé'st' \n  \t\r.,!3 ß") + list(OTHER_WHITE) + ["\x1c", "́", "<|endoftext|>", "漢", "İ", "Σ"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(5000)]
    whole, encoder = Tokenizer.from_file(f"{tokenizers}/{name}"), Encoder(f"{tokenizers}/{name}")
    for text, expected in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.ids, repr(text)


def test_plan_is_best_fit_over_single_items():
    rng = random.Random(5)
    for _ in range(30):
        capacity = rng.choice([7, 20, 64])
        items = [rng.randint(1, capacity) for _ in range(rng.randint(0, 200))]
        counts = {n: items.count(n) for n in set(items)}
        free = []
        for item in sorted(items, reverse=True):
            fitting = [s for s in free if s >= item]
            if fitting:
                free[free.index(min(fitting))] -= item
            else:
                free.append(capacity - item)
        plan = plan_slots(counts, capacity)
        used = defaultdict(list)
        for length, first, ranks, sequence, each, offset in plan:
            for r in range(ranks):
                used[sequence + r // each].append((offset + r % each * length, length))
        assert len(used) == len(free)
        assert sorted(n for parts in used.values() for _, n in parts) == sorted(items)
        for parts in used.values():
            ends = [a + n for a, n in sorted(parts)]
            assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packed_documents_come_back_whole(documents, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    packed = pack(documents, path, capacity=256, keep_ids=True).cache()
    rows, whole = packed.collect(), Tokenizer.from_file(path)
    texts = sorted((r.doc_id, tuple(whole.encode(r.text or "", add_special_tokens=False).ids + [0]))
                   for r in documents.collect())
    made = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(packed).collect()}
    assert all(len(ids) <= 256 for ids in made.values())
    assert sum(map(len, made.values())) == sum(len(ids) for _, ids in texts)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = made[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(ids.astype("<u4").tobytes()) == r.ids_crc32
        found[r.doc_id].append((r.piece, r.start, r.length, tuple(ids.tolist())))
    for doc_id, ids in texts:
        if doc_id != 305:  # two documents share this id
            assert sum((p[3] for p in found[doc_id]), ()) == ids
            assert [p[1] for p in found[doc_id]] == np.cumsum([0] + [p[2] for p in found[doc_id]])[:-1].tolist()
            assert all(p[2] == 256 for p in found[doc_id][1:])


def test_nothing_packs_into_nothing(no_documents, tokenizers):
    assert pack(no_documents, f"{tokenizers}/byte_bpe_50k.json").count() == 0
