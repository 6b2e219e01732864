"""Analyst role discovery by clustering the skill sets that postings require."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
)

from postloom.functions.expressions import nested_literal
from postloom.functions.skills import normalize_skill_set
from postloom.learning.vocabulary import Vocabulary
from postloom.operators.frames import with_materialized_column
from postloom.operators.ranking import most_frequent_per_group
from postloom.storage.scratch import materialize
from postloom.storage.tables import VersionedFolder

MAX_ITERATIONS = 50
SEED = 7


class RoleReport(VersionedFolder):
    """Versioned report with role assignments in ``postings`` and role summaries in ``roles``."""

    def publish(self, postings: DataFrame) -> DataFrame:
        """Cluster the postings, publish both tables as one version and return the stored assignments."""
        with self.new_version() as version_path:
            assign_roles(postings).write.parquet(f"{version_path}/postings")
            assignments = self.spark.read.parquet(f"{version_path}/postings")
            describe_roles(assignments).write.parquet(f"{version_path}/roles")
        return assignments


def assign_roles(postings: DataFrame, num_roles: int = 7) -> DataFrame:
    """Return ``row_id``, ``skills`` and a contiguous, zero-based ``cluster_no`` for each posting with skills.

    K-means is fitted on the distinct skill sets, weighted by posting count. This gives the same centroids
    as clustering the postings directly, and needs only one more scan of the postings to assign clusters.
    """
    skill_sets = with_materialized_column(
        postings, "skills", normalize_skill_set("skills")
    ).filter(F.size("skills") > 0)
    weighted_sets = materialize(skill_sets.groupBy("skills").count(), "skill-sets")
    if weighted_sets.isEmpty():
        return skill_sets.select("row_id", "skills", lit(0).alias("cluster_no"))
    vocabulary = Vocabulary(weighted_sets, "skills")
    # The default block solver fails when there are fewer distinct sets than clusters.
    k_means = KMeans(
        k=num_roles, weightCol="count", maxIter=MAX_ITERATIONS, seed=SEED, solver="row"
    )
    model = k_means.fit(vocabulary.with_vectors(weighted_sets, "features"))
    non_empty_clusters = [
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if size
    ]
    cluster_no = (
        array_position(
            nested_literal(non_empty_clusters, "array<int>"), col("prediction")
        ).cast("int")
        - 1
    )
    assignments = model.transform(vocabulary.with_vectors(skill_sets, "features"))
    return assignments.select("row_id", "skills", cluster_no.alias("cluster_no"))


def describe_roles(assignments: DataFrame, num_top_skills: int = 5) -> DataFrame:
    """Return the posting count and most frequent skills for each cluster."""
    mentions = assignments.select("cluster_no", explode("skills").alias("skill"))
    ranked_skills = sort_array(collect_list(struct("place", "skill", "mentions")))
    top_skills = most_frequent_per_group(
        mentions, "cluster_no", "skill", "mentions", num_top_skills
    )
    cluster_sizes = assignments.groupBy("cluster_no").agg(count("*").alias("postings"))
    return cluster_sizes.join(
        top_skills.groupBy("cluster_no").agg(ranked_skills.alias("top_skills")),
        "cluster_no",
    )
