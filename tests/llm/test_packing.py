"""Sequence packing: an exact round trip of every token, and tight sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import packing
from contrail.llm.subwords import LONGEST_RUN, ByteTokenizer

ODD = [None, "", " ", "one", "one", "<|endoftext|> is text <|endoftext|>", "a　b\x1c c\x85\r\n\n  d", "naïve ▁ 東京 🎉\x00", "x" * 30_000, "it's  'RE",
       " " * (LONGEST_RUN + 5) + "end", "word " * 5000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_library(path):
    fast, library = ByteTokenizer(path), Tokenizer.from_file(path)
    for special in (True, False):
        library.encode_special_tokens = not special
        for text in filter(None, ODD):
            assert fast.encode(text, special) == library.encode(text, add_special_tokens=False).ids


def test_every_token_has_its_place(documents, path):
    random.seed(3)
    rows = list(enumerate(ODD)) + [(None, "no id"), (7, "same id"), (7, "same id")]
    rows += [(100 + i, "tree and river " * random.randrange(400)) for i in range(300)]
    packed = packing.pack_documents(documents(rows), path, pile_bytes=100_000).collect()
    library = Tokenizer.from_file(path)
    wanted = sorted((str(i), tuple(library.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in rows)

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 1024
        pieces[r.doc_id].append((r.piece, r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    got = []
    for doc_id, found in pieces.items():
        if doc_id in (7, None):  # a repeated id, whose documents are short
            got += [(str(doc_id), tuple(ids)) for _, _, ids in found if doc_id is None or len(ids) < 1024]
            continue
        found.sort()
        joined = [x for _, _, ids in found for x in ids]
        assert [s for _, s, _ in found] == [sum(len(i) for _, _, i in found[:k]) for k in range(len(found))]
        assert all(len(ids) == 1024 for _, _, ids in found[1:])
        got.append((str(doc_id), tuple(joined)))
    assert sorted(got) == wanted
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024


def test_a_pile_is_packed_as_tightly_as_possible():
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 700, 4000))[::-1]
    sequence, offset = packing.place(lengths)
    assert sequence.max() + 1 <= -(-lengths.sum() // 1024) + 2
    # the rule itself, on a case that plain Python can state: the change of the sum of squares is least
    rooms = {}
    for size, at, start in zip(lengths[:400].tolist(), *(x[:400].tolist() for x in packing.place(lengths[:400]))):
        count = defaultdict(int)
        for room in rooms.values():
            count[room] += room > 0
        def squares(room):
            after = count | {room: count[room] - 1}
            after[room - size] = after.get(room - size, 0) + 1
            return sum(n * n for r, n in after.items() if r > 0)
        fitting = {room: squares(room) for room in count if room >= size and count[room]}
        if fitting:
            assert squares(rooms[at]) == min(fitting.values())
        else:
            assert at not in rooms
        assert start == 1024 - rooms.get(at, 1024)
        rooms[at] = rooms.get(at, 1024) - size


def test_an_empty_table(documents, path):
    assert packing.pack_documents(documents([]), path).count() == 0
