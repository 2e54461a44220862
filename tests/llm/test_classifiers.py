import numpy as np
import pytest
from pyspark.sql import functions as F

from tickscope.llm.language import fit_language, language_of
from tickscope.llm.quality import document_statistics, fit_quality, isotonic, quality_score
from tickscope.llm.toxicity import ToxicityModel, fit_toxicity, fold, match_weight, toxicity_score

# All texts here are made up from these words.
ENGLISH = "the water was cold and they went home with their friends before night".split()
GERMAN = "das wasser war kalt und sie gingen mit ihren freunden vor der nacht nach hause".split()


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents in two languages; every third is toxic, every fourth is noise."""
    rng, docs, labels = np.random.default_rng(4), [], []
    for i in range(400):
        words = list(rng.choice(ENGLISH if i % 2 else GERMAN, rng.integers(15, 60)))
        if i % 3 == 0:
            for at in rng.integers(0, len(words), 4):
                words[at] = str(rng.choice(["blorgish", "snarkovit", "blorgen"]))
        if i % 4 == 0:
            words = [w + "###" for w in words]
        docs.append((i, " ".join(words), "en" if i % 2 else "de", 1))
        labels.append((i, int(i % 4 != 0), int(i % 3 == 0)))
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string, score int")
    return documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(documents, labels, column, score, cut):
    scored = documents.join(labels, "doc_id").where("doc_id % 5 = 0").select(((score >= cut) == (F.col(column) == 1)).cast("int").alias("right"))
    return scored.agg(F.avg("right")).head()[0]


ODD = [(1, None), (2, ""), (3, "123 !?"), (4, "word " * 50_000), (None, "abc")]


def odd_rows(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def test_toxicity_on_held_out_documents(spark, corpus):
    documents, labels = corpus
    model = fit_toxicity(documents, labels.where("doc_id % 5 <> 0"))
    assert accuracy(documents, labels, "toxic", toxicity_score(F.col("text"), model), 0.7) > 0.95
    disguised = spark.createDataFrame([("they went BL0RGI$H home blоrgen",), ("they went home",)], "text string")
    high, low = (r[0] for r in disguised.select(toxicity_score(F.col("text"), model)).collect())
    assert high > 0.7 > low
    assert all(0 <= r[0] <= 1 for r in odd_rows(spark).select(toxicity_score(F.col("text"), model)).collect())
    assert fit_toxicity(documents, labels.limit(0)) == ToxicityModel()


def test_exception_phrases_and_longest_entries():
    model = ToxicityModel(((" clown", 3.0),)).with_phrases(["Clown fish"])
    assert match_weight(model.entries, fold("A CL0WN and a clown-fish")) == 3.0
    assert match_weight((), fold(None)) == 0


def test_matches_against_a_search_of_every_place():
    rng = np.random.default_rng(6)
    for _ in range(300):
        words = ["".join(rng.choice(list("ab"), rng.integers(1, 4))) for _ in range(8)]
        forms = [f" {w}" for w in words] + [f" {w} " for w in words] + [f" {a} {b} " for a, b in zip(words, words[1:])]
        entries = {str(e): float(rng.integers(0, 3)) for e in rng.choice(forms, 6)}
        text = fold(" ".join(rng.permutation(words)))
        places = [(i, i + len(e), w) for e, w in entries.items() for i in range(len(text)) if text.startswith(e, i)]
        longest = {i: (end, w) for i, end, w in sorted(places) if w}
        exceptions = [(i, end) for i, end, w in places if not w]
        expected = sum(w for i, (end, w) in longest.items() if not any(a <= i and end <= b for a, b in exceptions))
        assert match_weight(tuple(entries.items()), text) == expected


def test_folding_finds_words_in_any_disguise():
    assert fold("\U0001f600cl0wn。Ｃｌｏｗｎ \U0001d550\U0001d560\U0001d566 Clo\u200bwn cló\u0301wn") == " clown clown you clown clown "
    assert fold("한국 が हिन्दी") == " 한국 が हिन्दी "
    assert fold("a . . .   b") == fold("a b")


def test_exception_phrases_are_learned(spark):
    # Made-up texts: one word is an insult, but not where it is part of a fish's or a show's name.
    rng, rows = np.random.default_rng(9), []
    for i in range(600):
        words = [str(w) for w in rng.choice(ENGLISH, 20)]
        words[5:5] = ["blorgen"] if i % 3 == 0 else {0: ["blorgen", "fish"], 1: ["royal", "blorgen"]}.get(i // 3 % 12, [])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(documents.select("doc_id", "text"), documents)
    assert {" blorgen fish ", " royal blorgen "} <= {e for e, w in model.entries if w == 0}
    texts = ["they met a blorgen at night", "they met a blorgen fish at night", "they met a royal blorgen at night", "they met a blorgen at night" + " ." * 9000]
    scored = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", toxicity_score(F.col("text"), model))
    insult, fish, show, padded = (score for _, score in sorted(scored.collect()))
    assert insult == padded > 0.7 > max(fish, show)


def test_quality_on_held_out_documents(spark, corpus, scratch):
    documents, labels = corpus
    model = fit_quality(documents, labels.where("doc_id % 5 <> 0"), f"{scratch}/q")
    assert accuracy(documents, labels, "quality", quality_score(F.col("text"), model), 0.3) > 0.95
    assert all(0 <= r[0] <= 1 for r in odd_rows(spark).select(quality_score(F.col("text"), model)).collect())
    assert fit_quality(documents, labels.limit(0), f"{scratch}/none") is None


def test_scores_keep_the_true_shares_of_a_cut_down_sample(spark, scratch):
    # Made-up texts: a tenth is toxic and poor, and the marks of that are sometimes missing or misleading.
    rng, rows = np.random.default_rng(8), []
    for i in range(3000):
        bad = i % 10 == 0
        marked = rng.random() < (0.9 if bad else 0.06)
        words = [str(w) for w in rng.choice(ENGLISH, 20)] + ["blorgish ###"] * 3 * marked
        rows.append((i, " ".join(words), int(bad), int(not bad)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    toxicity = fit_toxicity(documents.select("doc_id", "text"), documents, per_label=250)
    quality = fit_quality(documents.select("doc_id", "text"), documents, f"{scratch}/q", per_label=250)
    scores = documents.select(F.avg(toxicity_score(F.col("text"), toxicity)), F.avg(quality_score(F.col("text"), quality)))
    assert scores.head() == pytest.approx((0.1, 0.9), abs=0.04)


@pytest.mark.parametrize("size", [10, 6000, 20_000])
def test_share_of_capitals_in_the_whole_text(size):
    assert document_statistics("Éa" * (size // 2))[-1] == 0.5


def test_isotonic_curve():
    assert isotonic(np.array([1.0, 3, 2, 4]), np.array([1.0, 1, 1, 1])).tolist() == [1, 2.5, 2.5, 4]


def test_language_on_held_out_documents(spark, corpus):
    documents, _ = corpus
    model = fit_language(documents.where("doc_id % 5 <> 0"))
    found = documents.where("doc_id % 5 = 0").select("lang", language_of(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.95
    odd = [r[0] for r in odd_rows(spark).select(language_of(F.col("text"), model)).collect()]
    assert [r.lang == "und" for r in odd] == [True, True, True, False, False]
    assert fit_language(documents.limit(0)) is None
    assert odd_rows(spark).select(language_of(F.col("text"), None).alias("f")).where("f.lang <> 'und'").count() == 0
