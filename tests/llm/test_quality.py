"""Test robust covariance estimation, the quality rules and the quality classifier."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import jobs
from shelfrank.llm.covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_covariance,
)
from shelfrank.llm.quality_classifier import (
    FactorisationMachine,
    SparseFeatures,
    TrainingConfig,
    fit_quality_model,
    load_model,
    save_model,
    score_quality,
    train,
)
from shelfrank.llm.quality_rules import assess_quality
from tests.helpers import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_in_input_order,
    add_null_and_duplicate_ids,
)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)


def test_robust_covariance_tolerates_20_percent_outliers_and_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    large_sample = np.vstack(
        [
            rng.multivariate_normal([1, 2], covariance, 16_000),
            rng.normal([6, -4], 0.3, (4000, 2)),
        ]
    )
    small_sample = np.vstack(
        [rng.multivariate_normal([0, 0], covariance, 9), [[3, -8], [40, 40], [-5, 9]]]
    )
    samples = [large_sample, small_sample, np.array([[7.0, 7.0]])]
    sizes, (x, y) = list(map(len, samples)), np.vstack(samples).T
    group_columns = {
        "group": np.repeat(range(3), sizes),
        "size": np.repeat(sizes, sizes),
    }
    points_df = spark.createDataFrame(pa.table({**group_columns, "x": x, "y": y}))
    rows = sorted(fit_robust_covariance(points_df, {"x": 1e-4, "y": 1e-4}).collect())
    factors = [np.linalg.inv(np.reshape(row.whitening, (2, 2))) for row in rows]

    assert rows[0].center == pytest.approx([1, 2], abs=0.05)
    assert factors[0] @ factors[0].T == pytest.approx(covariance, rel=0.15)
    min_det_subset = np.array(
        min(
            combinations(small_sample, 9),
            key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
        )
    )
    consistency_factor = 0.975 / chi_square_cdf(chi_square_quantile(0.975, 2), 4)
    assert rows[1].center == pytest.approx(min_det_subset.mean(axis=0))
    assert factors[1] @ factors[1].T == pytest.approx(
        consistency_factor * np.cov(min_det_subset.T, bias=True)
    )
    assert rows[2].center == [7, 7]


def test_outliers_are_detected_per_language_and_source(spark):
    generator = TextGenerator(8)

    def generate_text():
        return generator.line(generator.random.randint(60, 400))

    # The pipe-delimited and all-caps texts are synthetic.
    cases = [(generate_text(), "en", "blog", True) for _ in range(300)]
    cases += [(generate_text().replace(" ", "| "), "en", None, True) for _ in range(70)]
    cases += [(cases[0][0], "en", "blog", True)] * 2000
    cases += [
        (generate_text().replace(" ", "| "), "en", "blog", False),
        (generate_text().upper(), "en", "blog", False),
        (generate_text().upper(), "en", "tiny source", False),
        (generate_text(), "en", None, False),
        (generate_text(), None, None, True),
        (generator.line(20_000), "en", "blog", True),
        (generator.line(50), "en", "blog", True),
    ]
    base_rule_failures = [
        *EDGE_CASE_TEXTS,
        generator.line(49),
        "again and " * 26 + generator.line(50),
    ]
    cases += [(text, "en", "blog", False) for text in base_rule_failures]
    texts, langs, sources, expected_kept = zip(*cases)
    docs_df = create_documents_df(
        spark,
        texts,
        [n % 3 or None for n in range(len(texts))],
        lang=langs,
        source=sources,
        KEPT=langs,
    )
    rows = collect_in_input_order(assess_quality(docs_df))
    assert [row["kept"] for row in rows] == list(expected_kept)
    assert [row["base_failed"] for row in rows] == [
        text in base_rule_failures for text in texts
    ]
    assert all(
        (row["distance"] is None) == row["base_failed"] and "KEPT" not in row
        for row in rows
    )


def test_high_duplicate_line_ratio_alone_rejects_document(spark):
    generator = TextGenerator(10)

    # The repeated "menu" lines are synthetic boilerplate.
    def generate_text(num_lines, num_menu_lines=0):
        return "\n".join(
            [
                *(
                    generator.line(generator.random.randint(40, 80))
                    for _ in range(num_lines)
                ),
                *["menu"] * num_menu_lines,
            ]
        )

    normal_texts = [
        generate_text(generator.random.randint(2, 9)) for _ in range(200)
    ] + [generate_text(1, 2), generate_text(3, 3), generate_text(8, 2)]
    boilerplate_texts = [
        generate_text(5, 8),
        generate_text(5, 19),
        generate_text(8, 80),
    ]
    rows = collect_in_input_order(
        assess_quality(create_documents_df(spark, normal_texts + boilerplate_texts))
    )
    assert not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [True] * len(normal_texts) + [False] * len(
        boilerplate_texts
    )


def test_rules_and_classifier_agree_with_held_out_labels(spark, small):
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    assessed_pdf = (
        jobs.quality_outliers(spark, small)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        assessed_pdf.kept[assessed_pdf.quality == 1].mean() > 0.98
        and assessed_pdf.kept[assessed_pdf.quality == 0].mean() < 0.2
    )
    scored_pdf = (
        jobs.quality_scores(spark, small)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (scored_pdf.predicted == scored_pdf.quality).groupby(
        scored_pdf.quality
    ).mean().min() > 0.85


def test_linear_time_forward_pass_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.3, (9, 4)))
    indices = np.array([0, 2, 3, 7, 8])
    values = rng.normal(size=5)
    vectors = model.factors[indices] * values[:, None]
    logit = (
        0.3
        + model.weights[indices] @ values
        + sum(left @ right for left, right in combinations(vectors, 2))
    )
    scores, _ = model.forward(SparseFeatures(indices, values, np.array([0, 5, 5])))
    assert scores == pytest.approx(1 / (1 + np.exp([-logit, -0.3])))


def test_factorisation_machine_learns_xor_interaction():
    features = SparseFeatures(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32), np.arange(0, 9, 2)
    )
    labels = np.array([1.0, 0, 0, 1])
    assert train(features, labels, TrainingConfig()).forward(features)[
        0
    ] == pytest.approx(labels, abs=0.05)


def test_saved_classifier_scores_edge_cases_and_uses_metadata(spark, tmp_path):
    generator = TextGenerator(9)
    texts, ids = add_null_and_duplicate_ids(
        [
            *(generator.line(40) for _ in range(200)),
            generator.line(100_000),
            *EDGE_CASE_TEXTS,
        ]
    )
    licences = [None if doc_id is None or doc_id % 2 else "open" for doc_id in ids]
    docs_df = create_documents_df(spark, texts, ids, licence=licences)
    label_rows = [
        *((n, (n + 1) % 2) for n in range(-3, 150)),
        (0, 1),
        (170, None),
        (None, 1),
        (5000, 1),
    ]
    labels_df = table(spark, "doc_id long, label int", label_rows)
    save_model(
        spark,
        fit_quality_model(
            docs_df, labels_df, ["licence"], TrainingConfig(max_documents=120, rank=2)
        ),
        str(tmp_path),
    )
    scores = np.array(
        [
            row["score"]
            for row in collect_in_input_order(
                score_quality(docs_df, load_model(spark, str(tmp_path)))
            )
        ]
    )
    assert ((0 <= scores) & (scores <= 1)).all() and scores[-1] == scores[0]
    assert list(scores[153:200] > 0.5) == [
        licence == "open" for licence in licences[153:200]
    ]
