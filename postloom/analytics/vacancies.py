"""Match postings to the same vacancy across sites, title edits and reposts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    flatten,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from postloom.functions.text import (
    character_ngrams,
    company_key,
    has_content,
    lower_without_whitespace,
)
from postloom.model import PLACEHOLDERS
from postloom.operators.components import connected_components
from postloom.operators.distribution import salted_join, with_group_min, with_group_size
from postloom.operators.duplicates import (
    LANDING_ORDER,
    VACANCY_DEDUP_KEYS,
    deduplicate_by_url,
    deduplicate_by_vacancy,
)
from postloom.operators.similar_partner import find_similar_match
from postloom.storage.scratch import materialize

VACANCY_KEYS = ["company", "title"]
RECOVERABLE_FIELDS = (
    "location",
    "experience",
    "employment_type",
    "salary",
    "skills",
    "description",
)


def compute_source_overlap(source_rows: DataFrame) -> DataFrame:
    """Compute per-site and shared vacancy counts and Jaccard similarity for each day and site pair.

    Vacancies are pre-aggregated by site combination, which has low cardinality.
    """
    combinations = (
        _filter_has_company_and_title(source_rows)
        .select("run_date", *VACANCY_KEYS, "source")
        .groupBy("run_date", *VACANCY_KEYS)
        .agg(sort_array(collect_set("source")).alias("sources"))
        .groupBy("run_date", "sources")
        .count()
        .groupBy("run_date")
        .agg(collect_list(struct("sources", "count")).alias("combinations"))
    )

    def count_listed_on(*sites: str) -> Column:
        matching = F.filter(
            "combinations",
            lambda entry: size(array_except(array(*sites), entry["sources"])) == 0,
        )
        return aggregate(
            matching, lit(0).cast("bigint"), lambda total, entry: total + entry["count"]
        )

    daily_sites = array_distinct(flatten("combinations.sources"))
    return (
        combinations.withColumn("source_a", explode(daily_sites))
        .withColumn(
            "source_b",
            explode(F.filter(daily_sites, lambda site: site > col("source_a"))),
        )
        .select(
            "run_date",
            "source_a",
            "source_b",
            count_listed_on("source_a").alias("vacancies_a"),
            count_listed_on("source_b").alias("vacancies_b"),
            count_listed_on("source_a", "source_b").alias("shared"),
        )
        .withColumn(
            "jaccard",
            col("shared") / (col("vacancies_a") + col("vacancies_b") - col("shared")),
        )
    )


def site_lead_times(source_rows: DataFrame) -> DataFrame:
    """Compute each site's lag behind the earliest listing for vacancies posted on multiple sites.

    Vacancies seen on the first run date are excluded because their earlier history is unknown.
    """
    first_listings = (
        _filter_has_company_and_title(source_rows)
        .groupBy(*VACANCY_KEYS, "source")
        .agg(F.min("run_date").alias("listed_on"))
    )
    # Each window partition has one row per site.
    vacancy_window = Window.partitionBy(*VACANCY_KEYS)
    first_run_date = source_rows.agg(F.min("run_date")).scalar()
    listing_stats = first_listings.withColumns(
        {
            "sites": count("*").over(vacancy_window),
            "earliest": F.min("listed_on").over(vacancy_window),
        }
    )
    lag_days = datediff("listed_on", "earliest")
    return (
        listing_stats.filter((col("sites") > 1) & (col("earliest") > first_run_date))
        .groupBy("source")
        .agg(
            count("*").alias("shared_vacancies"),
            count_if(lag_days == 0).alias("listed_first"),
            avg(lag_days).alias("mean_days_behind"),
            F.max(lag_days).alias("max_days_behind"),
        )
    )


def recoverable_fields(source_rows: DataFrame) -> DataFrame:
    """Find missing fields in deduplicated rows that can be filled from a dropped duplicate.

    Duplicates share a day, company and title. The merge keeps the preferred site's row even if it has
    no salary or description. Returns one row per retained row and ``field_name``, with the ``value``
    from the first duplicate that has one.
    """

    def is_populated(name: str) -> Column:
        return has_content(name) & ~col(name).isin(*PLACEHOLDERS)

    def first_candidate(name: str) -> Column:
        return F.min(
            when(is_populated(name), struct(*LANDING_ORDER, col(name).alias("value")))
        )

    missing_fields = array_compact(
        array(*(when(~is_populated(name), name) for name in RECOVERABLE_FIELDS))
    )
    deduplicated = deduplicate_by_vacancy(
        deduplicate_by_url(source_rows.withColumn("gaps", missing_fields))
    )
    candidate_map = map_from_arrays(
        lit(list(RECOVERABLE_FIELDS)), array(*map(first_candidate, RECOVERABLE_FIELDS))
    )
    vacancy_candidates = (
        _filter_has_company_and_title(source_rows)
        .groupBy(*VACANCY_DEDUP_KEYS)
        .agg(candidate_map.alias("offers"))
    )
    return (
        deduplicated.join(vacancy_candidates, list(VACANCY_DEDUP_KEYS))
        .select("*", explode("offers").alias("field_name", "offer"))
        .filter(col("offer").isNotNull() & array_contains("gaps", col("field_name")))
        .select(
            "run_date",
            "row_id",
            "source",
            "field_name",
            "offer.value",
            col("offer.source").alias("donor_source"),
            col("offer.row_id").alias("donor_row_id"),
        )
    )


def reposted_postings(source_rows: DataFrame) -> DataFrame:
    """Find URLs first seen after another URL with the same site, company and title was last seen.

    The lookup side keeps one URL per vacancy and last-seen date, so it stays bounded for vacancies with many URLs.
    """
    join_keys = ["source", *VACANCY_KEYS]
    first_row = F.min(struct(col("run_date").alias("first_seen"), "row_id", *join_keys))
    url_spans = (
        _filter_has_url(source_rows)
        .groupBy("url")
        .agg(first_row.alias("first_row"), F.max("run_date").alias("last_seen"))
        .select("url", "first_row.*", "last_seen")
    )
    urls = materialize(
        _filter_has_company_and_title(url_spans).drop("row_id"), "url-spans"
    )
    last_seen_lookup = (
        urls.groupBy(*join_keys, "last_seen")
        .agg(F.min("url").alias("url"))
        .groupBy(*join_keys)
        .agg(collect_list(struct("last_seen", "url")).alias("endings"))
    )
    prior_listings = F.filter(
        "endings", lambda listing: listing["last_seen"] < col("first_seen")
    )
    return (
        salted_join(urls, last_seen_lookup, join_keys, spread_by="url")
        .withColumn("previous", array_max(prior_listings))
        .filter(col("previous").isNotNull())
        .select(
            "url",
            *join_keys,
            "first_seen",
            col("previous.url").alias("previous_url"),
            datediff("first_seen", "previous.last_seen").alias("gap_days"),
        )
    )


def find_duplicate_clusters(source_rows: DataFrame) -> DataFrame:
    """Return each URL with the minimum URL and size of its duplicate cluster.

    Clusters are connected components of URLs that share a company and title. Each URL gets an edge to
    its group's minimum URL rather than to every other URL in the group.
    """
    url_keys = materialize(
        _filter_has_url(source_rows).select("url", *VACANCY_KEYS).distinct(),
        "url-names",
    )
    edges = with_group_min(
        _filter_has_company_and_title(url_keys),
        VACANCY_KEYS,
        "url",
        "hub",
        spread_by="url",
    )
    clusters = connected_components(edges, "url", "hub").toDF("url", "cluster_url")
    assignments = (
        url_keys.select("url")
        .distinct()
        .join(clusters, "url", "left")
        .withColumn("cluster_url", coalesce("cluster_url", "url"))
    )
    assignments_with_size = with_group_size(
        assignments, ["cluster_url"], "cluster_size", spread_by="url"
    )
    return assignments_with_size.select("url", "cluster_url", "cluster_size")


def find_cross_site_matches(postings: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Match each posting to one on a higher-priority site with the same employer and a similar title, if any.

    Titles are compared by character trigrams, ignoring case and whitespace.
    """
    title_trigrams = postings.select(
        "row_id",
        "source",
        company_key("company").alias("block"),
        sort_array(character_ngrams(lower_without_whitespace("title"), 3)).alias(
            "items"
        ),
    )
    return find_similar_match(title_trigrams.filter(col("block") != ""), threshold)


def _filter_has_url(df: DataFrame) -> DataFrame:
    return df.filter(col("url") != "")


def _filter_has_company_and_title(df: DataFrame) -> DataFrame:
    return df.filter((col("company") != "") & (col("title") != ""))
