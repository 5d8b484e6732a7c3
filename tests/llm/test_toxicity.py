"""Restored spellings and held-out accuracy of the toxicity scores. All insults are the tables' or made up for the test."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from termgrove.llm.toxicity import LetterModel, documents_toxicity, letter_triples, plain_word, toxicity_scores, train_toxicity_model


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def model(spark, tables):
    return train_toxicity_model(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))


def test_triples_cover_all_documents(spark):
    docs = spark.createDataFrame([("Ab ab",), (None,), ("ab",)], "text string").repartition(3)
    triples = letter_triples(docs).reshape(27, 27, 27)
    assert triples[0, 1, 2] == triples[1, 2, 0] == 3


def test_disguised_words_are_restored(model):
    letters = LetterModel(model.triples)
    for disguised, plain in {"$tupid": "stupid", "stuuuupid": "stupid", "tr4sh": "trash", "s.t.u.p.i.d": "stupid", "Moron!!!": "moron", "plain": "plain", "tra$h,": "trash"}.items():
        assert plain_word(disguised, letters) == plain


def test_stretched_and_doubled_insults_have_weight(model):
    for word in ("st" + "u" * 40 + "pid", "s" + "." * 30 + "t.u.p.i.d", "-".join("sssstttuuupppiiid"), "stuupiid", "morron", "wortthlless", "worthless"):
        assert model.word_weight(word) > 1, word
    assert model.word_weight("this.is,a-" * 5000) == 0


def test_marks_between_words_part_them(model):
    insult = model.word_weight("idiot")
    for word in ("hello,idiot", "the.idiot", "you/idiot", "such-an-idiot", "hello,id1ot", "oh,i.d.i.o.t"):
        assert model.word_weight(word) >= insult > 1, word
    assert model.word_weight("such-an-hour") == model.word_weight("don't") == 0


def test_insults_of_two_characters_count(spark):
    """Made-up labels: one short word marks the toxic documents."""
    rows = [(i, f"그 사람 은 {'병신' if i % 4 == 0 else '친구'} 이다 {i % 7}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(9, 5)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity_scores(docs, train_toxicity_model(docs, labels)).where("held_out").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in found) and len(found) > 100


def test_disguised_insults_count(spark, model):
    clean = "the and of that with this from are was in the edge of thing " * 4
    texts = [clean + "stupid trash loser", clean + "$tupid tr4sh l0ser", clean + "s t u p i d tra$h looooser", clean, "", None, clean + "so,stupid and,trash an-idiot"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = {r.doc_id: r.predicted for r in toxicity_scores(docs, model).collect()}
    assert found == {0: 1, 1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 1}


def test_every_word_of_a_spaced_text_counts(model):
    def weight(text):
        return model.evidence(pa.array([text]))[0][0]

    assert weight("He is a s t u p i d man") > 1 and weight("u i d i o t") > 1 and weight("é s t u p i d") > 1
    text = "the thing was in the house and that stupid man is an idiot and a moron"
    assert weight(" ".join(text.replace(" ", ""))) > 0.9 * weight("stupid idiot moron")
    assert weight(" ".join("thethingwasinthehouse" * 20)) == 0


def test_spaced_words_end_with_their_text(model):
    texts = ["this is a", "i d i o t", "", "a b", "s t u p i d"]
    alone = [model.evidence(pa.array([t]))[0][0] for t in texts]
    assert model.evidence(pa.array(texts))[0] == pytest.approx(alone) and alone[1] > 1 and alone[4] > 1


def test_held_out_documents_are_told_apart(spark, tables):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = documents_toxicity(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = np.array([(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels])
    toxic = held[:, 0] == 1
    assert held[toxic, 1].mean() > 0.9 and held[~toxic, 1].mean() < 0.01


@pytest.mark.parametrize(("folder", "least"), [("sf0.001", 2), ("sf0.01", 14)])
def test_few_labels_are_enough(spark, data_root, folder, least):
    """Of 5 and 18 toxic documents held out, 2 and 4 hold no insult."""
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/{folder}/labels.parquet").collect()}
    held = [(labels[r.doc_id], r.predicted) for r in documents_toxicity(spark, f"{data_root}/{folder}").collect() if r.held_out and r.doc_id in labels]
    assert held.count((1, 1)) >= least and held.count((0, 1)) == 0


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity_model(docs, labels)
    assert [r.predicted for r in toxicity_scores(docs, model).collect()] == [0, 0]
    assert toxicity_scores(docs.limit(0), train_toxicity_model(docs.limit(0), labels)).collect() == []
