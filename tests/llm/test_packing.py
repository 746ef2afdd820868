import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from eventide.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_token_once_and_lie_without_gaps(spark):
    rng = random.Random(1)
    odd = [None, "", " ", "\n\n a", "İstanbul DON'T we'll x).. a.b, c_d 12,5. é.", "<|endoftext|> <|EndOfText|>.", "a b\x1cc d", "Été."]
    texts = odd + [" ".join(rng.choice(["Word,", "other", "Überlang.", "x1"]) for _ in range(rng.randrange(1, 900))) for _ in range(80)] + ["long " * 5000]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1), (0, None, 1)], "doc_id long, text string, offset int")
    found = packing.packed(rows.repartition(4), PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    pieces, bins = defaultdict(dict), defaultdict(list)
    for r in found:
        pieces[r.doc_id][r.piece] = r
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert len(pieces[i]) == -(-len(ids) // 2048), i
        for k, r in pieces[i].items():
            part = ids[k * 2048:(k + 1) * 2048]
            assert (r.start, r.length, r.ids_crc32) == (k * 2048, len(part), zlib.crc32(part.tobytes())), i
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r.length for r in found)
    assert len(bins) <= 11 / 9 * -(-total // 2048) + 1  # what best fit in falling order guarantees
    assert sum(r.doc_id == 0 for r in found) == 2 and None in pieces


def test_ids_equal_the_tokenizers_on_texts_of_all_scripts():
    rng = random.Random(7)
    tokenizer, encode = Tokenizer.from_file(PATH), packing._encoder(PATH)
    ranges = [(32, 127), (0xA0, 0x250), (0x370, 0x530), (0x590, 0x700), (0x900, 0xE80), (0x1E00, 0x2070), (0x3040, 0x3200), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0x1F600, 0x1F650)]
    made_up = lambda: "".join(chr(rng.randrange(*rng.choice(ranges))) if rng.random() < 0.8 else rng.choice("  .,\n\t'") for _ in range(rng.randrange(1, 60)))
    for text in ["वह पहाड़, नदी और बाढ़.", "İ. Straße, Ünal. É, e\u0301."] + [made_up() for _ in range(5000)]:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
