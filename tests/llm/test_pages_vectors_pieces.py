"""Main text of pages, nearest vectors and piece tokens."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tallyframe.llm import main_text, nearest, piece_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_main_text_of_given_and_odd_pages(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "pages.parquet"))
    made = [(-1, None, None), (-2, None, ""), (-3, "u", """<html><body><div class="menu"><ul><li>Home</li><li>News</li></ul></div>
        <div class="content"><h1>Fish &amp; chips</h1><p>Eaten   by the\nsea, with salt and vinegar, since long ago.</p></div>
        <div class="comments"><p>First!</p></div><div id="footer">Imprint</div></body></html>""")]
    rows = main_text.extract_main_text(pages.unionByName(spark.createDataFrame(made, pages.schema))).collect()
    got = {r.page_id: r.text for r in rows}
    assert got[-1] == got[-2] == "" and got[-3] == "Fish & chips Eaten by the sea, with salt and vinegar, since long ago."
    assert all(r.n_chars == len(r.text) for r in rows) and len(rows) == pages.count() + 3
    article = pages.select("page_id", F.regexp_extract("html", "(?s)<article>(.*)</article>", 1).alias("a")).collect()
    right = sum(got[r.page_id] == " ".join(t for t, _ in main_text.Blocks(r.a).found) for r in article)
    assert right >= 0.98 * len(article)


def test_main_text_of_deeply_nested_pages(spark, small_dir):
    """Made-up pages; what is nested deep still belongs to the part that holds it."""
    model = main_text.learn_blocks(spark.read.parquet(os.path.join(small_dir, "pages.parquet")))
    story = "The harbour was rebuilt in stone after the great storm of that winter."
    page = f"""<html><body><div class="page"><div><div class="menu"><div><ul><li><div>Home</div></li><li><div>News</div></li></ul></div></div>
        <article><div><div class="row"><section><div><h1>Harbour</h1><p>{story}</p><p>{story}</p></div></section></div></div></article>
        <noscript><div><p>Please turn scripts on.</p></div></noscript><svg><g><g><text>Drawn words</text></g></g></svg>
        <section class="comments"><ol><li><article><div><p>I remember that storm, it took our roof and the boat.</p></div></article></li>
        <li><article><div><p>Thank you for this story.</p></div></article></li></ol></section></div></div></body></html>"""
    blocks = main_text.Blocks(page).found
    assert not any(t in ("Please turn scripts on.", "Drawn words") for t, _ in blocks)
    kept = [t for (t, _), yes in zip(blocks, model.is_main([blocks])[0]) if yes]
    assert kept == ["Harbour", story, story]


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(3).normal(0, 0.3, (600, 12)).astype("float32")
    x[7] = x[8] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [float("nan")] * 12), (1002, []), (1003, [1.0]), (None, [1.0] * 12)]
    got = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(x.astype(float) * 256).astype(int)
    expected = set()
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        first = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(first, 1)}
    assert {tuple(r) for r in got} == expected


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    made = ["", " ", "  two  spaces \n and\ttabs ", "日本語 ▁ mark", "é€😀", "x" * 300]
    return made + [r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("text").collect()]


def test_pieces_give_the_text_back(spark, texts):
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    back = piece_tokens.decode_documents(piece_tokens.encode_documents(docs, MODEL), MODEL).orderBy("doc_id").collect()
    assert [r.text for r in back] == [*texts, ""]


def test_pieces_score_as_high_as_the_best_segmentation(texts):
    """The same pieces and scores as a unigram vocabulary of the sentencepiece library; ties may differ."""
    model = ModelProto()
    with open(MODEL, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -math.log(2 - piece.score) if piece.type == piece.NORMAL else piece.score
    library, ours = SentencePieceProcessor(model_proto=model.SerializeToString()), piece_tokens.piece_tokens(MODEL)
    for text in (t[:200] for t in texts if t.isascii()):
        a, b = (sum(model.pieces[i].score for i in ids) for ids in (library.encode(text), ours.encode(text)))
        assert a == pytest.approx(b, rel=1e-5)
