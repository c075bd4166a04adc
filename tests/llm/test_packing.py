import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from paystream.llm.packing import best_fit, pack, pack_documents

DOCS = "doc_id long, text string, length string"


def test_best_fit_uses_the_tightest_open_bin():
    assert best_fit([7, 5, 5, 3], 10) == [0, 1, 1, 0]
    assert best_fit([], 10) == []


def test_pieces_rebuild_every_document(spark):
    texts = ["a b c", None, "", "the end " * 1500, "a b c", "<|endoftext|> x<|endoftext|>", " " * 1_000_000 + "a", "  two  spaces\n\n é ▁"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, "a b c", "clash")], DOCS)
    rows = pack_documents(docs, capacity=64, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        mine = rows[rows.doc_id == i].sort_values(["sequence_id", "start"] if i == 0 else "start")
        copies = 2 if i == 0 else 1
        assert np.concatenate(mine.ids.tolist()).tolist() == expected * copies
        assert sorted(mine.piece) == sorted(list(range(len(mine) // copies)) * copies)
        assert all(mine.length.to_numpy()[1:] == 64) or copies == 2
    for row in rows.itertuples():
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 64


@pytest.mark.parametrize(("bins_per_group", "excess"), [(50, 1.1), (5000, 1.03)])
def test_packing_is_near_the_lower_bound(spark, bins_per_group, excess):
    items = spark.range(3000).selectExpr("id AS item", "1 + pmod(xxhash64(id), 1000) AS length")
    places = pack(items, bins_per_group=bins_per_group).join(items, "item").toPandas()
    assert len(places) == 3000 and places.item.is_unique
    assert places.groupby("sequence_id").length.sum().max() <= 1024
    assert places.sequence_id.nunique() <= excess * places.length.sum() / 1024


def test_sizes_that_never_fit_together_end(spark):
    items = spark.range(500).selectExpr("id AS item", "600L AS length")
    assert pack(items, bins_per_group=40).select("sequence_id").distinct().count() == 500


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], DOCS)).count() == 0
