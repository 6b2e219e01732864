"""Tests for ML models: holdout performance, label leakage and degenerate training sets."""

from random import Random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from postloom.learning import vocabulary
from postloom.learning.industry import IndustryClassifier
from postloom.learning.roles import assign_roles, describe_roles
from postloom.learning.salary import SalaryEstimator
from postloom.learning.skill_tags import SkillTagger
from postloom.learning.spellings import discover_spellings
from postloom.learning.topics import fit_industry_topics
from postloom.operators import distribution
from postloom.queries import learned
from postloom.sources.tables import read_table
from tests.support import (
    make_df,
    collect_dicts,
    make_rule_book,
    read_input_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def postings(sample_dir):
    return {
        row["row_id"]: row for row in read_input_rows(sample_dir, "market_postings")
    }


def parse_skill_tags(posting):
    return {tag.strip().lower() for tag in (posting["skills"] or "").split(",")} - {
        "",
        "미확인",
    }


def test_industry_classifier_meets_accuracy_threshold(spark, sample_dir, postings):
    predictions = collect_dicts(learned.industry_classifier(spark, sample_dir))
    test_rows = [row for row in predictions if row["used_for"] == "test"]
    accuracy = mean(
        row["predicted_industry"] == postings[row["row_id"]]["industry"]
        for row in test_rows
    )
    assert len(predictions) == len(postings) and len(test_rows) >= 100
    assert accuracy >= 0.8
    assert abs(mean(row["confidence"] for row in test_rows) - accuracy) < 0.1
    assert all(
        0 < row["confidence"] <= 1
        and row["predicted_industry"] not in ("기타", "헤드헌팅")
        for row in predictions
    )


def test_skill_tagger_meets_f1_threshold(spark, sample_dir, postings):
    predictions = collect_dicts(learned.skill_tagger(spark, sample_dir))
    test_rows = [row for row in predictions if row["used_for"] == "test"]
    predicted_tags = {
        (row["row_id"], row["skill"]) for row in test_rows if row["predicted"]
    }
    true_tags = {
        (row["row_id"], row["skill"])
        for row in test_rows
        if row["skill"] in parse_skill_tags(postings[row["row_id"]])
    }
    assert len(predictions) == 20 * sum(
        bool(posting["description"]) for posting in postings.values()
    )
    assert (
        2 * len(predicted_tags & true_tags) / (len(predicted_tags) + len(true_tags))
        >= 0.8
    )


def test_skill_without_cues_falls_back_to_majority_class(spark, tmp_path):
    tags = ["SQL", "SQL", "SQL, R"]
    postings_df = make_df(
        spark,
        "market_postings",
        [{"skills": skills, "description": "분석"} for skills in tags],
    )
    tagger = SkillTagger(spark, str(tmp_path))
    tagger.train(postings_df)
    assert set(collect_tuples(tagger.predict(postings_df), "skill", "predicted")) == {
        ("r", False),
        ("sql", True),
    }


def test_salary_estimator_outperforms_median_baseline(spark, sample_dir, postings):
    estimates = collect_dicts(learned.salary_estimator(spark, sample_dir))
    median_pay = median(row["pay"] for row in estimates if row["used_for"] == "train")
    test_rows = [row for row in estimates if row["used_for"] == "test"]
    assert len(estimates) == len(postings) and all(
        row["estimated_pay"] > 0 for row in estimates
    )
    mae = mean(abs(row["pay"] - row["estimated_pay"]) for row in test_rows)
    assert mae <= 0.6 * mean(abs(row["pay"] - median_pay) for row in test_rows)


@pytest.mark.parametrize(
    "kind, label, other_label, output",
    [
        (
            IndustryClassifier,
            "industry",
            "공공기관",
            ["predicted_industry", "confidence"],
        ),
        (SalaryEstimator, "salary", "99999만원", ["estimated_pay"]),
        (SkillTagger, "skills", "Cobol", ["skill", "predicted"]),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, kind, label, other_label, output
):
    model = kind(spark, str(tmp_path))
    postings_df = read_table(spark, awkward_dir, "market_postings")
    relabelled_df = postings_df.withColumn(
        label, when(col("row_id") % 5 == 0, other_label).otherwise(col(label))
    )
    predictions_by_run = []
    for df in (postings_df, relabelled_df):
        assert model.train(df)["test_rows"] > 0
        predictions_by_run.append(
            collect_tuples(kind(spark, str(tmp_path)).predict(df), "row_id", *output)
        )
    assert predictions_by_run[0] == predictions_by_run[1] != []


@pytest.mark.parametrize(
    "kind, output, learned_value",
    [
        (IndustryClassifier, "predicted_industry", "교육"),
        (SalaryEstimator, "estimated_pay", 3000.0),
    ],
)
def test_model_fits_single_row_and_predicts_null_without_training_data(
    spark, tmp_path, kind, output, learned_value
):
    model = kind(spark, str(tmp_path))
    for labelled_id, expected in ((1, learned_value), (5, None)):
        labelled_row = {"row_id": labelled_id, "industry": "교육", "salary": "3000만원"}
        postings_df = make_df(spark, "market_postings", [labelled_row, {}])
        model.train(postings_df)
        assert collect_tuples(model.predict(postings_df), output) == [
            (expected,),
            (expected,),
        ]


def test_role_clusters_are_compact_and_stable(spark, sample_dir, postings):
    assignments = collect_dicts(learned.role_clusters(spark, sample_dir))
    skill_sets = [parse_skill_tags(postings[row["row_id"]]) for row in assignments]
    skills = sorted(set().union(*skill_sets))
    features = np.array(
        [[skill in tags for skill in skills] for tags in skill_sets], dtype=float
    )
    cluster_ids = np.array([row["cluster_no"] for row in assignments])
    assert len(assignments) == sum(
        bool(parse_skill_tags(posting)) for posting in postings.values()
    )
    assert [row["skill_count"] for row in assignments] == list(map(len, skill_sets))
    assert set(cluster_ids) == set(range(7))

    squared_distances = np.array(
        [
            ((features - features[cluster_ids == cluster_id].mean(0)) ** 2).sum(1)
            for cluster_id in range(7)
        ]
    )
    assigned_squared_distances = squared_distances[
        cluster_ids, np.arange(len(features))
    ]
    assert (
        assigned_squared_distances.sum()
        <= 0.85 * ((features - features.mean(0)) ** 2).sum()
    )
    assert (
        np.mean(assigned_squared_distances <= squared_distances.min(0) + 1e-9) >= 0.95
    )


def test_cluster_count_is_capped_by_distinct_skill_sets(spark):
    postings_df = make_df(
        spark,
        "market_postings",
        [{"skills": text} for text in ("R, sql", "SQL,r", "Git", "")],
    )
    role_summary_df = describe_roles(assign_roles(postings_df)).withColumn(
        "skills", col("top_skills.skill")
    )
    assert collect_tuples(role_summary_df, "postings", "skills") == [
        (1, ["git"]),
        (2, ["r", "sql"]),
    ]
    assert collect_tuples(role_summary_df, "cluster_no") == [(0,), (1,)]


def test_spelling_discovery_finds_exactly_the_injected_variants(spark):
    rng = Random(1)
    spellings = {
        "Python": ["Python", "파이썬"],
        "GA4": ["ga4", "구글 애널리틱스"],
        "SQL": ["SQL"],
        "Pandas": ["pandas"],
    }
    postings = []
    for _ in range(400):
        skills = rng.sample(sorted(spellings), 2)
        lines = [
            f"{rng.choice(spellings[skill])} {rng.choice(['사용 경험', '활용 역량'])}"
            for skill in skills
        ]
        postings.append({"skills": ", ".join(skills), "description": "\n".join(lines)})
    discovered_df = discover_spellings(
        make_df(spark, "market_postings", [*postings, {}]),
        make_rule_book(spark, skill=spellings),
    )
    assert collect_tuples(discovered_df, "skill", "spelling") == [
        ("GA4", "구글 애널리틱스"),
        ("Python", "파이썬"),
    ]


def test_dictionary_tagged_postings_are_not_negative_examples_for_spellings(spark):
    source_tagged_rows = [
        {"skills": "Python", "description": f"파이썬 {suffix}"}
        for suffix in ("경험", "역량")
    ] * 10
    dictionary_tagged_rows = [
        {"source": "site4", "skills": "SQL", "description": "SQL, 파이썬을 씁니다"}
    ] * 60
    postings_df = make_df(
        spark, "market_postings", source_tagged_rows + dictionary_tagged_rows
    )
    discovered_df = discover_spellings(
        postings_df, make_rule_book(spark, skill=["Python", "SQL"])
    )
    assert collect_tuples(discovered_df, "skill", "spelling", "gained_postings") == [
        ("Python", "파이썬", 60)
    ]


def test_spelling_discovery_excludes_partially_overlapping_bigrams(spark):
    postings = [
        {"skills": skill, "description": f"{prefix} {suffix}"}
        for skill, prefix in (("A/B", "대조 실험"), ("SQL", "실험 결과 SQL"))
        for suffix in ("경험", "역량") * 10
    ]
    discovered_df = discover_spellings(
        make_df(spark, "market_postings", postings),
        make_rule_book(spark, skill=["A/B", "SQL"]),
    )
    assert collect_tuples(discovered_df, "skill", "spelling") == [("A/B", "대조 실험")]


def test_spelling_discovery_finds_variants_in_sample_data(spark, sample_dir):
    discovered = collect_tuples(
        learned.skill_spelling_discovery(spark, sample_dir), "skill", "spelling"
    )
    assert discovered == [
        ("Amplitude", "앰플리튜드"),
        ("GA4", "지에이포"),
        ("SQL", "쿼리 작성"),
    ]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = Random(1)
    terms_by_industry = {
        industry: [industry + letter for letter in "abcdefghijklmnopqrstuvwxyz"]
        for industry in ("bank", "shop", "game")
    }
    postings = [
        {
            "industry": industry,
            "description": " ".join(rng.choices(terms_by_industry[industry], k=8)),
        }
        for industry in [*terms_by_industry] * 150
    ]
    postings += [{"industry": "bank"}, {"industry": "none", "description": "unheard"}]
    topic_shares = collect_dicts(
        fit_industry_topics(
            make_df(spark, "market_postings", postings), stopwords=[], topics=3
        )
    )
    assert {row["industry"] for row in topic_shares} == {*terms_by_industry, "none"}
    for industry, terms in terms_by_industry.items():
        industry_topics = [row for row in topic_shares if row["industry"] == industry]
        dominant_topic = max(industry_topics, key=lambda row: row["share"])
        assert sum(row["share"] for row in industry_topics) == pytest.approx(1)
        assert dominant_topic["postings"] == 150 and dominant_topic["share"] > 0.8
        assert set(dominant_topic["top_terms"].split(", ")) <= set(terms)


def test_topic_model_covers_all_industries_including_one_with_only_rare_terms(
    spark, monkeypatch
):
    monkeypatch.setattr(vocabulary, "OWN_DIMENSIONS", 7)
    descriptions = {
        "bank": "analyst loan credit risk",
        "shop": "analyst cart order coupon",
    }
    postings = [
        {"industry": industry, "description": text}
        for industry, text in descriptions.items()
    ] * 50
    postings.append({"industry": "small", "description": "seldom heard"})
    topic_shares = collect_dicts(
        fit_industry_topics(make_df(spark, "market_postings", postings), stopwords=[])
    )
    dominant_topics = {
        row["industry"]: row
        for row in sorted(topic_shares, key=lambda row: row["share"])
    }
    assert {industry: row["postings"] for industry, row in dominant_topics.items()} == {
        "bank": 50,
        "shop": 50,
        "small": 1,
    }
    for industry, text in descriptions.items():
        assert set(dominant_topics[industry]["top_terms"].split(", ")[:3]) == set(
            text.split()[1:]
        )


def test_rare_skills_separate_role_clusters(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "OWN_DIMENSIONS", 1)
    postings_df = make_df(
        spark,
        "market_postings",
        [{"skills": text} for text in ("SQL", "SQL, R", "Cobol", "Ada")],
    )
    assert collect_tuples(assign_roles(postings_df), "cluster_no") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_skill_tagger_does_not_cap_qualifying_cues_per_skill(spark, tmp_path):
    variant_rows = [
        {"skills": "Python", "description": f"spelling{i}"}
        for i in range(150)
        for _ in range(15)
    ]
    postings_df = make_df(
        spark,
        "market_postings",
        variant_rows + [{"skills": "SQL", "description": "query"}] * 5000,
    )
    assert SkillTagger(spark, str(tmp_path)).train(postings_df)["f1"] == 1


def test_rare_terms_are_used_when_vocabulary_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 1000)
    shared_description = " ".join(f"w{i}" for i in range(140_000))
    labelled_rows = [
        {
            "industry": industry,
            "company": industry * 2,
            "description": shared_description,
        }
        for industry in "ab"
    ]
    postings_df = make_df(
        spark, "market_postings", [*labelled_rows, {"company": "aa"}, {"company": "bb"}]
    )
    classifier = IndustryClassifier(spark, str(tmp_path))
    classifier.train(postings_df)
    assert [
        industry
        for _, industry in collect_tuples(
            classifier.predict(postings_df), "row_id", "predicted_industry"
        )
    ] == list("abab")
