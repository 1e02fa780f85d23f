import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import language


def test_held_out_accuracy(spark, data_root):
    got = language.identify_languages_job(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    right = got.join(docs, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred != 'und'")
    share, n, low = right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("lang"), F.min("score")).first()
    assert n > 150 and share >= 0.97 and 0 <= low <= 1
    assert got.count() == docs.count()


def test_odd_rows(spark):
    # Made-up sentences; the label column of the rows to predict must not matter.
    rows = [(i, t, lang) for i, (t, lang) in enumerate([
        ("the cat and the dog with that thing", "en"), ("der hund und die katze nicht schön", "de"),
        ("le chien et la maison avec eux", "fr"), ("el perro y la casa están aquí", "es"), ("koira ja kissa ovat täällä", "fi"),
    ] * 4)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(train)
    assert sorted(model.families) == [["de", "en"], ["es", "fr"], ["fi"]]
    odd = [(1, None, "en"), (2, "", None), (3, "123 !?", "fr"), (4, "der hund " * 300_000, "es"), (None, "la maison avec eux", "en")]
    got = language.predict(spark.createDataFrame(odd, "doc_id long, text string, lang_pred string"), model).collect()
    assert {(x.doc_id, x.lang_pred) for x in got} == {(1, "und"), (2, "und"), (3, "und"), (4, "de"), (None, "fr")}
    nothing = language.train(train.limit(0))
    assert [x.lang_pred for x in language.predict(train.limit(1), nothing).collect()] == ["und"]


def test_keeps_texts_in_a_learned_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = language.split_of("doc_id", 4) == 2
    model, clean = language.train(docs.where(~held_out)), docs.where(held_out & language.has_letter(F.col("text")))
    assert language.with_language(clean, model).count() >= 0.99 * clean.count()
    # Made-up letter noise.
    r = random.Random(1)
    noise = [(i, " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(100))) for i in range(200)]
    noise = spark.createDataFrame(noise, "doc_id long, text string")
    assert language.with_language(noise, model).count() <= 2
    unlabelled = language.train(docs.limit(50).withColumn("lang", F.lit(None).cast("string")))
    assert language.with_language(noise, unlabelled).count() == 200


def test_learns_languages_made_of_copies(spark):
    # Made-up sentences, each repeated many times.
    rows = [("the cat and the dog with that thing", "en"), ("der hund und die katze nicht schön", "de"), ("koira ja kissa ovat täällä", "fi")]
    copies = spark.createDataFrame(rows, "text string, lang string").crossJoin(spark.range(20_000))
    assert sorted(language.train(copies).families) == [["de", "en"], ["fi"]]


def test_training_widens_few_profiles_at_once():
    random = np.random.default_rng(0)
    profiles = random.random((1200, language.FEATURES), np.float32).astype(np.float16)
    first = np.arange(1200) % 2 == 0
    tracemalloc.start()
    language._svm(profiles, first, ~first, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * profiles.nbytes
