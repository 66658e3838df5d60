"""Token ids and decoded texts, compared with the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from silverline.llm.piece_codec import decode_texts, encode_texts
from tests.llm.corpus import documents, texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

ODD = [" ", "  a", "a▁b", "▁", "▁▁ ▁x", "tab\tline\r\n", "\0", "é ﬁ 　", "<s> </s> <unk> <0x0A>", "\U0001f600 日本語 text", " " * 3000, "a" * 3000,
       "ab" * 2000, "-" * 300 + "x", " " * 40 + "the"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_as_the_library(spark, model_file):
    rng = random.Random(6)
    parts = [*"abest \n.,19-=", "é", "日", "▁", "the", "ing", "  "]
    rows = ODD + texts() + ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(500)]
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoded = encode_texts(documents(spark, rows), model_file)
    got = {r.doc_id: r for r in decode_texts(encoded, model_file).collect()}
    assert len(got) == len(rows)
    for k, text in enumerate(rows):
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[k].ids, "<u4").tolist() == ids, text
        assert got[k].decoded == model.decode(ids)


def test_decodes_any_ids(spark, model_file):
    """Ids in an order that no text gives: lone bytes, unknown pieces, several begin ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(7)
    pool = [0, 1, 2, *range(3, 259), *rng.sample(range(259, 32000), 300)]
    rows = [rng.choices(pool, k=rng.randint(0, 12)) for _ in range(400)] + [None, []]
    table = spark.createDataFrame([(k, None if r is None else np.array(r, "<u4").tobytes(), "x") for k, r in enumerate(rows)],
                                  "id bigint, ids binary, text string")
    got = {r.id: r.decoded for r in decode_texts(table, model_file).collect()}
    assert got == {k: None if r is None else model.decode(r) for k, r in enumerate(rows)}


def test_empty_table_and_repeated_ids(spark, model_file):
    docs = documents(spark, ["one", "two"])
    assert encode_texts(docs.where("false"), model_file).count() == 0
    assert encode_texts(docs.withColumn("doc_id", F.lit(None).cast("bigint")), model_file).count() == 2
