"""Skill tagging across spelling variants, trained on employer-provided tags."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    size,
    split,
    try_divide,
)

from postloom.functions.expressions import nested_literal
from postloom.functions.skills import normalize_skill_set
from postloom.functions.text import join_with_spaces
from postloom.learning.base import Learner, used_for
from postloom.learning.cues import compute_cue_strengths, extract_cue_terms
from postloom.model import SITE_WITH_TAGS
from postloom.operators.distribution import LookupTable
from postloom.operators.frames import create_empty_df, create_small_df
from postloom.operators.ranking import most_frequent
from postloom.storage.scratch import materialize

NUM_TARGET_SKILLS = 20

PREDICTION_SCHEMA = (
    "row_id bigint, skill string, used_for string, tagged boolean, predicted boolean"
)


class SkillTagger(Learner):
    """Multi-label classifier backed by an interpretable table of cue terms for the most frequently tagged skills.

    A term is a cue if its confidence is at least halfway between the skill's base rate and 1.
    A skill is predicted when the posting's title or description contains one of that skill's cues.
    """

    def examples(self, postings: DataFrame) -> DataFrame:
        is_labelled = (col("source") == SITE_WITH_TAGS) & (
            size(normalize_skill_set("skills")) > 0
        )
        return postings.filter(col("description") != "").select(
            "row_id",
            used_for(is_labelled),
            normalize_skill_set("skills").alias("skills"),
            extract_cue_terms(join_with_spaces("title", "description")).alias("terms"),
        )

    def fit(self, train_df: DataFrame, train_count: int, model_path: str) -> None:
        tags = train_df.select(explode("skills").alias("skill"))
        base_rates = {
            row.skill: row.postings / train_count
            for row in most_frequent(
                tags, "skill", "postings", NUM_TARGET_SKILLS
            ).collect()
        }
        targets = create_small_df(
            self.spark, base_rates.items(), "skill string, share double"
        )
        examples = train_df.withColumn(
            "skills",
            array_intersect(
                "skills", nested_literal(list(base_rates), "array<string>")
            ),
        )
        cues = (
            compute_cue_strengths(examples)
            .join(targets, "skill")
            .filter(col("confidence") >= (1 + col("share")) / 2)
        )
        _drop_redundant_phrases(cues).select("skill", "term", "postings").write.parquet(
            f"{model_path}/cues"
        )
        cue_counts = (
            self.spark.read.parquet(f"{model_path}/cues")
            .groupBy("skill")
            .agg(count("*").alias("cues"))
        )
        targets.join(cue_counts, "skill", "left").fillna(0).write.parquet(
            f"{model_path}/targets"
        )

    def load(self, model_path: str) -> tuple[list[Row], LookupTable]:
        targets = self.spark.read.parquet(f"{model_path}/targets").take(
            NUM_TARGET_SKILLS
        )
        return targets, LookupTable(
            self.spark.read.parquet(f"{model_path}/cues").select("term", "skill")
        )

    def apply(
        self, examples: DataFrame, model: tuple[list[Row], LookupTable] | None
    ) -> DataFrame:
        if not model:
            return create_empty_df(self.spark, PREDICTION_SCHEMA)
        (targets, cue_lookup), posting_cols = model, ("row_id", "used_for", "skills")
        # Fall back to the majority class for skills with no cues.
        default_skills = nested_literal(
            [row.skill for row in targets if not row.cues and row.share > 0.5],
            "array<string>",
        )
        terms_df = examples.select(*posting_cols, explode_outer("terms").alias("term"))
        return (
            cue_lookup.join(terms_df, ["term"], spread_by="row_id", how="left")
            .groupBy(*posting_cols)
            .agg(array_union(collect_set("skill"), default_skills).alias("given"))
            .withColumn(
                "skill",
                explode(
                    nested_literal([row.skill for row in targets], "array<string>")
                ),
            )
            .withColumn("tagged", array_contains("skills", col("skill")))
            .withColumn("predicted", array_contains("given", col("skill")))
            .select("row_id", "skill", "used_for", "tagged", "predicted")
        )

    def measure(self, predictions: DataFrame) -> DataFrame:
        predicted_positives = count_if("predicted")
        actual_positives = count_if("tagged")
        true_positives = count_if(col("predicted") & col("tagged"))
        return predictions.agg(
            count_distinct("row_id").alias("test_rows"),
            try_divide(true_positives, predicted_positives).alias("precision"),
            try_divide(true_positives, actual_positives).alias("recall"),
            try_divide(
                2 * true_positives, predicted_positives + actual_positives
            ).alias("f1"),
        )


def _drop_redundant_phrases(cues: DataFrame) -> DataFrame:
    """Drop phrases containing a word that is already a cue for the same skill."""
    cues = materialize(cues, "cues")
    phrase_words = cues.filter(col("term").contains(" ")).withColumn(
        "word", explode(split("term", " "))
    )
    redundant_phrases = phrase_words.join(
        cues.select("skill", col("term").alias("word")), ["skill", "word"]
    )
    return cues.join(redundant_phrases, ["skill", "term"], "left_anti")
