from collections import Counter
from itertools import islice, product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from quayside.llm.classifier import train_classifier
from quayside.llm.corpus import read_corpus
from quayside.llm.jobs import train_and_score_documents, quality_scores
from quayside.llm.quality import drop_rejected, score_documents, extract_url_site
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    documents,
    generate_text,
    read_sample_rows,
    split,
    table,
)
from tests.support import sample_dir

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


class StubClassifier:
    """Classifier stub that parses each document's text as its log-likelihood ratio."""

    aspects = ("quality",)

    def prior_log_odds(self, aspect):
        return 0.0

    def evidence(self, text_bytes):
        return F.struct(text_bytes.cast("string").cast("double").alias("quality"))


def test_held_out_accuracy(spark):
    docs_df, labels_df = (
        read_corpus(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = train_and_score_documents(docs_df, labels_df.where("doc_id % 3 > 0"))
    scored_df = scored_df.selectExpr(
        "doc_id", "keep", "quality.score >= 0.5 AS good", "civility.score < 0.5 AS rude"
    )
    holdout = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (holdout.good == holdout.quality).mean() > 0.98
    assert holdout.good[holdout.quality == 0].mean() < 0.05
    assert holdout.rude[holdout.toxic == 1].mean() > 0.9
    assert holdout.keep[(holdout.quality == 1) & (holdout.toxic == 0)].mean() > 0.98


def test_only_out_of_vocabulary_words_fall_back_to_stem(spark):
    # The insults are synthetic test data. Each word form occurs only once.
    def make_text(seed, *words):
        return " ".join([generate_text(seed, 40), *words])

    def make_insults(seed):
        return [
            f"zörp{suffix}" for suffix in generate_text(f"endings {seed}", 3).split()
        ]

    rows = [(n, make_text(n, *make_insults(n))) for n in range(100)]
    rows += [
        (
            n,
            make_text(
                n, *generate_text(-n, 2).split(), "zörpfish" if n % 10 == 0 else "trout"
            ),
        )
        for n in range(100, 400)
    ]
    rows += [
        (400, make_text(400, *make_insults(400))),
        (401, make_text(401, "zörpfish", "and", "trout")),
    ]
    labels_df = table(spark, LABELS_SCHEMA, [(n, 1, int(n < 100)) for n in range(400)])
    scored_df = train_and_score_documents(documents(spark, rows), labels_df).where(
        "doc_id >= 400"
    )
    assert set(row_counts(scored_df, "doc_id", "keep")) == {(400, False), (401, True)}


def test_ambiguous_documents_use_site_priors_with_shrinkage_for_sparse_sites(
    spark, no_broadcasts
):
    sites = {
        ("good", "a"): (95, 5),
        ("good", "b"): (90, 10),
        ("good", "spam"): (10, 30),
        ("fine", "a"): (90, 10),
    }
    sites |= {
        ("bad", "a"): (5, 95),
        ("bad", "b"): (10, 90),
        ("poor", "a"): (10, 90),
        ("tiny", "a"): (0, 1),
    }
    rows = [
        (0, text, *site)
        for site, (num_good, num_bad) in sites.items()
        for text in ["9"] * num_good + ["-9"] * num_bad
    ]
    rows += [
        (1, "0", *site)
        for site in [*sites, ("good", "new"), ("bad", "new"), (None, None)]
    ]
    scored_df = score_documents(
        documents(spark, rows), StubClassifier(), F.col("source"), F.col("lang")
    )
    assert row_counts(scored_df.where("doc_id = 0"), "keep") == {
        (True,): 310,
        (False,): 331,
    }

    reindexed_rows = [(i, *row[1:]) if row[0] else row for i, row in enumerate(rows)]
    scored_df = score_documents(
        documents(spark, reindexed_rows),
        StubClassifier(),
        F.col("source"),
        F.col("lang"),
    )
    scores = {
        rows[doc_id][2:]: score
        for doc_id, score in row_counts(
            scored_df.where("doc_id > 0"), "doc_id", "quality.score"
        )
    }
    assert (
        scores["good", "a"] > scores["good", "new"] > 0.6 > 0.4 > scores["good", "spam"]
    )
    assert (
        scores["bad", "a"]
        < scores["bad", "new"]
        < scores["tiny", "a"]
        < scores[None, None]
    )
    assert scores[None, None] == pytest.approx(310 / 641, abs=0.01)


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls_df = table(
        spark,
        "url string",
        zip(["https://Example.org/blog/2020/a?b=/c", "http://example.org/page", None]),
    )
    assert set(urls_df.select(*extract_url_site()).collect()) == {
        ("example.org", "/blog"),
        ("example.org", ""),
        (None, None),
    }


@pytest.mark.parametrize(
    "labels",
    [[], [(9004, 1, None), (9007, 1, 0), (9007, 1, 0), (None, 0, 1), (1, 0, 1)]],
)
def test_rejects_only_blank_texts_without_negative_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    accepted_df = drop_rejected(
        docs_df, train_and_score_documents(docs_df, table(spark, LABELS_SCHEMA, labels))
    )
    assert accepted_df.columns == docs_df.columns
    assert row_counts(accepted_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_DOCUMENTS if split(row[1])
    )


def test_training_respects_max_rows_and_max_words(spark):
    docs_df = documents(
        spark, [(n, "each text has these same words") for n in range(100)]
    )
    labels_df = table(
        spark, "doc_id bigint, quality boolean", [(n, n % 2 == 0) for n in range(1000)]
    )
    lexicon = train_classifier(
        docs_df, labels_df, ["quality"], max_rows=10, max_words=4
    ).lexicon
    assert lexicon.counts.sum(axis=(1, 2)).tolist() == [10] * 4


@pytest.mark.parametrize("bound, entries", [({}, 210_002), ({"max_words": 5}, 5)])
def test_lexicon_prefers_rare_informative_word_over_common_neutral_words(
    spark, bound, entries
):
    # The insult and neutral words are synthetic. The neutral words and their stems produce 210,001 lexicon entries.
    neutral_text = " ".join(
        f"word{a}{b}{c}{d}"
        for a, b, c, d in islice(product(ascii_lowercase, repeat=4), 104_922)
    )
    docs_df = documents(
        spark, [(n, f"{neutral_text} {'zrp' if n < 3 else ''}") for n in range(6)]
    )
    labels_df = table(
        spark, "doc_id bigint, civility boolean", [(n, n >= 3) for n in range(6)]
    )
    lexicon = train_classifier(docs_df, labels_df, ["civility"], **bound).lexicon
    insult_features, unseen_features = lexicon.features([b"zrp", b"zrq"])
    assert (insult_features > unseen_features).any()
    assert len(lexicon.ids) == entries


def test_job_scores_every_document(spark, odd_corpus):
    rows = quality_scores(spark, odd_corpus).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        read_sample_rows(odd_corpus, "documents", "doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.keep == (min(row.score, row.civility) >= 0.5)
        for row in rows
    )


def test_handles_empty_input(spark):
    assert train_and_score_documents(
        documents(spark, []), table(spark, LABELS_SCHEMA, [(1, 1, 0)])
    ).isEmpty()
