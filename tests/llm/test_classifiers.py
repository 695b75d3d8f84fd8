"""Tests for the quality and toxicity models, evaluated on held-out documents. Toxic terms are synthetic."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtcast.frames import create_local_df
from courtcast.llm import chains, toxicity
from courtcast.llm.arrays import sigmoid
from courtcast.llm.boosting import BoostedTrees, BoostingSettings
from courtcast.llm.chains import Chain, SparseRows, fit_logistic
from courtcast.llm.corpus import read_corpus
from courtcast.llm.labels import IS_HELD_OUT_EXPR, sample_training_data
from courtcast.llm.quality import STATISTICS, QualityModel, text_statistics
from courtcast.llm.queries import quality_scores, toxicity_scores
from courtcast.llm.toxicity import ToxicityModel
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import assert_same_rows, rows_of

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_LABELS = [
    (1, 0, 0),
    (2, 0, None),
    (None, 1, 1),
    (4, None, 1),
    (5, 1, 0),
    (5, 0, 1),
    (6, 1, 1),
    (99, 1, 0),
]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*matrix.shape, *np.nonzero(matrix), matrix[matrix != 0])


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    targets = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(float)
    model = BoostedTrees.fit(rows[:2500], targets[:2500], BoostingSettings())
    assert np.mean((model.predict(rows[2500:]) > 0.5) == targets[2500:]) > 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = [
        model.base + sum(traverse_tree(row, *tree) for tree in trees)
        for row in rows[:50]
    ]
    assert model.predict(rows[:50]) == pytest.approx(sigmoid(np.array(margins)))


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(3)
    settings = BoostingSettings(trees=4, depth=3, feature_share=1.0)
    rows = rng.integers(0, 9, (500, 3)).astype(float)
    targets = (rows[:, 0] * rows[:, 1] + rng.normal(0, 8, 500) > 16).astype(float)
    model = BoostedTrees.fit(rows, targets, settings)
    margins = np.full(500, model.base)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        residuals, hessians = targets - sigmoid(margins), sigmoid(margins) * sigmoid(
            -margins
        )

        def leaf_weight(mask: np.ndarray) -> float:
            return residuals[mask].sum() / (hessians[mask].sum() + settings.ridge)

        def split_gain(in_node: np.ndarray, goes_left: np.ndarray) -> float:
            sides = in_node & goes_left, in_node & ~goes_left
            gain = (
                sum(leaf_weight(side) * residuals[side].sum() for side in sides)
                - leaf_weight(in_node) * residuals[in_node].sum()
            )
            return (
                gain
                if min(hessians[side].sum() for side in sides) >= settings.min_curvature
                else 0
            )

        node_masks = [np.ones(500, bool)]
        for in_node, feature, threshold in zip(node_masks, features, thresholds):
            best_gain = max(
                split_gain(in_node, column <= value)
                for column in rows.T
                for value in range(9)
            )
            goes_left = rows[:, feature] <= threshold
            assert split_gain(in_node, goes_left) == pytest.approx(best_gain, abs=1e-9)
            node_masks += [in_node & goes_left, in_node & ~goes_left]
        assert leaves == pytest.approx(
            [
                settings.learning_rate * leaf_weight(mask)
                for mask in node_masks[len(features) :]
            ]
        )
        margins += leaves @ node_masks[len(features) :]


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(
            STATISTICS,
            text_statistics("Buy now.\nBuy now.\n\n  café #42 (cheap)!".encode()),
        )
    )
    assert 0 < stats.pop("compressed_share") < 2
    byte_counts = {
        "lower": 18,
        "upper": 2,
        "digit": 2,
        "space": 6,
        "newline": 3,
        "full_stop": 2,
        "pause": 0,
    }
    byte_counts |= {
        "exclamation": 1,
        "separator": 0,
        "symbol": 1,
        "bracket": 2,
        "non_ascii": 2,
        "distinct_line_byte": 26,
    }
    expected = {
        "bytes": 39,
        "words": 7,
        "lines": 3,
        "word_length": 30 / 7,
        "line_words": 7 / 3,
    }
    expected |= {
        "distinct_word_share": 5 / 7,
        "top_word_share": 2 / 7,
        "short_word_share": 3 / 7,
    }
    expected |= {"distinct_line_share": 2 / 3, "finished_line_share": 2 / 3}
    assert stats == pytest.approx(
        expected | {f"{kind}_share": count / 39 for kind, count in byte_counts.items()}
    )
    assert not text_statistics(b"").any()


def test_text_statistics_count_all_words_in_long_text():
    text = EDGE_CASE_ROWS[-1][1].encode()
    stats = dict(zip(STATISTICS, text_statistics(text)))
    words = text.split()
    assert (stats["words"], stats["distinct_word_share"]) == (
        len(words),
        len(set(words)) / len(words),
    )


def test_fit_logistic_matches_newton_solution():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(400, 6)) * (rng.random((400, 6)) < 0.5)
    target = (matrix[:, 0] + rng.normal(size=400) > 0).astype(float)
    weights = np.zeros(6)
    for _ in range(20):
        probs = sigmoid(matrix @ weights)
        hessian = matrix.T * (probs * (1 - probs)) @ matrix + np.eye(6)
        weights -= np.linalg.solve(hessian, matrix.T @ (probs - target) + weights)
    assert fit_logistic(
        to_sparse_rows(matrix), target, np.ones(400), 1.0
    ) == pytest.approx(weights, abs=0.01)


def test_chain_relies_on_earlier_classifier_only_if_predictive_out_of_fold():
    target = (np.random.default_rng(2).random(300) < 0.5).astype(float)
    targets = np.stack([target, target], axis=1)
    overfit_chain = Chain.fit(
        to_sparse_rows(3 * np.eye(300)), targets, folds=3, ridge=0.3
    )
    predictive_chain = Chain.fit(
        to_sparse_rows(target[:, None]), targets, folds=3, ridge=0.3
    )
    assert overfit_chain.links[1][-1] < 0.5 < 2 < predictive_chain.links[1][-1]


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS toxic"
    )
    first, second = (
        rows_of(sample_training_data(df, df, ["toxic"], 50))
        for df in (docs, docs.repartition(3))
    )
    assert len(first) == 50 and sorted(first) == sorted(second)


def test_quality_on_held_out_documents(spark, sample_dir):
    scored = quality_scores(spark, sample_dir).toPandas()
    assert scored["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored["doc_id"]
    ]
    assert (
        scored["score"].between(0, 1).all()
        and (scored["predicted"] == (scored["score"] >= 0.3)).all()
    )
    held_out = scored[scored["held_out"]].merge(
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    )
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() > 0.8


def test_held_out_labels_do_not_leak_into_quality_model(spark, small_dir, tmp_path):
    read_corpus(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    labels = read_corpus(spark, small_dir, "labels")
    flipped = labels.selectExpr(
        "doc_id", f"if({IS_HELD_OUT_EXPR}, 1 - quality, quality) AS quality"
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)),
        quality_scores(spark, small_dir),
        tolerance=0,
    )


def test_toxicity_on_held_out_documents(spark, large_dir):
    docs = read_corpus(spark, large_dir)
    labels = read_corpus(spark, large_dir, "labels")
    model = ToxicityModel.fit(docs, labels.where(f"NOT {IS_HELD_OUT_EXPR}"))
    assert model.categories == ("theme_1", "theme_2", "theme_3", "toxic")
    held_out = model.score(
        docs.join(
            labels.where(IS_HELD_OUT_EXPR).selectExpr("doc_id", "toxic AS truth"),
            "doc_id",
        )
    ).toPandas()
    positive_rate = held_out.groupby("truth")["toxic"].mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01


def test_toxicity_model_distinguishes_labelled_categories(spark):
    toxic_phrases = {1: " “SNARL” snarl", 2: " hiss, Hiss!"}
    docs = make_documents(
        spark,
        [(n, random_text(n, 30) + toxic_phrases.get(n % 4, "")) for n in range(400)],
    )
    labels = spark.range(300).selectExpr(
        "id AS doc_id",
        "id % 4 = 1 AS threat",
        "id % 4 = 2 AS mockery",
        "id % 4 IN (1, 2) AS toxic",
    )
    scored = ToxicityModel.fit(docs, labels, ["threat", "mockery"]).score(
        docs.where("doc_id >= 300")
    )
    expected = [(n, n % 4 == 1, n % 4 == 2, n % 4 in (1, 2)) for n in range(300, 400)]
    assert_same_rows(
        scored.selectExpr("doc_id", "p_threat > 0.5", "p_mockery > 0.5", "toxic"),
        expected,
    )


def test_toxicity_model_learns_unlabelled_categories_from_text_without_spaces(spark):
    toxic_phrases = {1: "吠える吠える", 2: "hisshiss"}
    texts = [
        random_text(n, 8) + toxic_phrases.get(n % 4, "") + random_text(-n - 1, 8)
        for n in range(400)
    ]
    docs = make_documents(
        spark, [(n, text.replace(" ", "")) for n, text in enumerate(texts)]
    )
    labels = spark.range(300).selectExpr("id AS doc_id", "id % 4 IN (1, 2) AS toxic")
    scored = ToxicityModel.fit(docs, labels, 2).score(docs.where("doc_id >= 300"))
    predictions = set(
        rows_of(
            scored.selectExpr(
                "doc_id % 4", "p_theme_1 > 0.5", "p_theme_2 > 0.5", "toxic"
            )
        )
    )
    assert len(predictions) == 4 and {
        category for category, *_, toxic in predictions if toxic
    } == {1, 2}
    assert {prediction[1:3] for prediction in predictions} == {
        (False, False),
        (True, False),
        (False, True),
    }


def plain_terms(text: str) -> tuple[Counter, float]:
    """Return the term frequencies of a text and its length in words."""
    normalized = re.sub("[\xa0-\xbf\u2000-\u206f\u3000-\u3003]", " ", text.lower())
    words = re.findall(rb"[a-z0-9\x80-\xff]+", normalized.encode())
    ngrams = [
        (6, word[start : start + 6])
        for word in words
        if len(word) > 16
        for start in range(1, len(word) - 5)
    ]
    prefixes = [(size, word[:size]) for size in (None, 4, 6) for word in words]
    return Counter(prefixes + ngrams), len(words) + len(ngrams) / 6


def test_term_hash_depends_on_every_byte_of_word():
    texts = [
        "abcdefghXXXXijklmnop abcdefghYYYYijklmnop",
        "",
        "abcdefgh12345678 12345678abcdefgh É, é…",
        random_text(1, 500),
    ]
    doc_indices, terms, sizes = toxicity._terms([text.encode() for text in texts])
    for index, (term_counts, size) in enumerate(map(plain_terms, texts)):
        assert (
            sorted(Counter(terms[doc_indices == index]).values()),
            sizes[index],
        ) == (sorted(term_counts.values()), size)


def test_toxicity_scores_match_reference_classifier_chain(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    labels = read_corpus(spark, sample_dir, "labels")
    model = ToxicityModel.fit(docs, labels)
    texts = dict(rows_of(docs.select("doc_id", "text")))
    term_hashes = {}
    for text in texts.values():
        term_hashes.update(
            zip(
                plain_terms(text)[0],
                dict.fromkeys(toxicity._terms([text.encode()])[1].tolist()),
            )
        )

    sample = rows_of(
        sample_training_data(docs, labels, ["toxic"], len(texts)).select(
            "text", "toxic"
        )
    )
    toxic_freq, clean_freq = Counter(), Counter()
    for text, label in sample:
        toxic_freq.update(dict.fromkeys(plain_terms(text)[0], label))
        clean_freq.update(dict.fromkeys(plain_terms(text)[0], 1 - label))
    prior = sum(label for _, label in sample) / len(sample)
    vocab = [
        term
        for term, freq in toxic_freq.items()
        if freq >= 2 and freq / prior > 2 * clean_freq[term] / (1 - prior)
    ]
    assert model.terms.tolist() == sorted(map(term_hashes.get, vocab))

    term_index = {
        term: column for column, term in enumerate(sorted(vocab, key=term_hashes.get))
    }
    expected = []
    for doc_id, (term_counts, size) in zip(texts, map(plain_terms, texts.values())):
        densities = {
            term_index[term]: 100 * term_counts[term] / (100 + size)
            for term in term_counts
            if term in term_index
        }
        probs = []
        for weights in model.chain.links:
            margin = sum(weights[column] * value for column, value in densities.items())
            probs.append(float(sigmoid(margin + weights[len(vocab) :] @ [1, *probs])))
        expected.append((doc_id, *probs, probs[-1] > 0.5))
    assert_same_rows(toxicity_scores(spark, sample_dir), expected)


def test_fit_logistic_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(chains, "_MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(
            to_sparse_rows(np.eye(4)), np.array([1.0, 0, 1, 0]), np.ones(4), 0.1
        )


@pytest.mark.parametrize(
    ("kind", "output"), [(QualityModel, "score"), (ToxicityModel, "p_toxic")]
)
def test_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, kind, output):
    model = kind.fit(odd_docs, create_local_df(spark, EDGE_CASE_LABELS, LABEL_SCHEMA))
    scores = rows_of(model.score(odd_docs).select("doc_id", output))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert rows_of(model.score(no_docs).select(output)) == []

    empty_model = kind.fit(no_docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert rows_of(empty_model.score(odd_docs).select(output).distinct()) == [(0.5,)]
