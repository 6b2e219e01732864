"""Queries that train a model on the active postings and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from postloom.learning.base import Learner
from postloom.learning.industry import IndustryClassifier
from postloom.learning.roles import RoleReport
from postloom.learning.salary import SalaryEstimator
from postloom.learning.skill_tags import SkillTagger
from postloom.learning.spellings import discover_spellings
from postloom.learning.topics import fit_industry_topics
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table
from postloom.storage.scratch import create_scratch_folder


def industry_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the industry of each active posting, with a confidence score."""
    return _train_and_predict(IndustryClassifier, spark, data_dir).drop("industry")


def skill_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the 20 most common employer-tagged skills apply to each posting with a description."""
    return _train_and_predict(SkillTagger, spark, data_dir).drop("tagged")


def salary_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated annual salary of each active posting alongside the disclosed salary."""
    return _train_and_predict(SalaryEstimator, spark, data_dir)


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting with skills to a role cluster, writing the cluster profiles as a side effect."""
    assignments = RoleReport(spark, create_scratch_folder(spark, "roles")).publish(
        read_table(spark, data_dir, "market_postings")
    )
    return assignments.select(
        "row_id", size("skills").alias("skill_count"), "cluster_no"
    )


def skill_spelling_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of dictionary skills in the descriptions and suggest them as new keywords."""
    return discover_spellings(
        _read_postings(spark, data_dir), RuleBook.read(spark, data_dir)
    )


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the descriptions and return each topic's share per industry."""
    return fit_industry_topics(
        _read_postings(spark, data_dir),
        RuleBook.read(spark, data_dir).keywords("stopword"),
    )


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_postings", spread=True)


def _train_and_predict(
    kind: type[Learner], spark: SparkSession, data_dir: str
) -> DataFrame:
    learner = kind(spark, create_scratch_folder(spark, "model"))
    postings = _read_postings(spark, data_dir)
    learner.train(postings)
    return learner.predict(postings)
