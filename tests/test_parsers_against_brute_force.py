"""Test the HTML and CSV queries and their downstream jobs against plain Python reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from operator import itemgetter

from postloom.model import POSTING_COLUMNS
from postloom.queries import collection, merge, sites, streams
from tests import brute_force
from tests.support import (
    assert_result,
    sql_records,
    read_input_rows,
    collect_tuples,
    write_tables,
)


def merge_with_sql(rows, data_dir, staging_dir):
    """Run the daily merge SQL on the rows in the given order, starting with no stored postings."""
    rules = {
        table: read_input_rows(data_dir, table)
        for table in ("keyword_rules", "company_industries")
    }
    return sql_records(
        merge.DAILY_REFRESH_SQL,
        write_tables(staging_dir, source_postings=rows, **rules),
    )


def test_site2_cards_and_conditions(spark, data_dir):
    cards = list(brute_force.site2_cards(data_dir))
    assert_result(sites.site2_card_extract(spark, data_dir), cards)
    assert_result(sites.site2_condition_spans(spark, data_dir), cards)


def test_site2_deadlines(spark, data_dir):
    def try_parse_date(text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    label_counts = Counter(
        (card["run_date"], card["date_label"])
        for card in brute_force.site2_cards(data_dir)
    )
    expected = [
        {
            "run_date": day,
            "date_label": label,
            "deadline": text,
            "deadline_date": try_parse_date(text),
            "cards": count,
        }
        for (day, label), count in label_counts.items()
        for text in [brute_force.parse_card_deadline(label, day)]
    ]
    assert_result(sites.normalize_deadline(spark, data_dir), expected)


def test_site2_source_table(spark, data_dir):
    assert_result(
        sites.site2_source_table(spark, data_dir), brute_force.site2_postings(data_dir)
    )


def test_site3_cards(spark, data_dir):
    assert_result(
        sites.site3_card_extract(spark, data_dir), brute_force.site3_cards(data_dir)
    )


def test_site3_slots(spark, data_dir):
    assert_result(
        sites.site3_slot_fill(spark, data_dir), brute_force.site3_details(data_dir)
    )


def test_site3_label_audit(spark, data_dir):
    assert_result(
        sites.site3_company_label_audit(spark, data_dir),
        brute_force.site3_label_counts(data_dir),
    )


def test_site3_source_table(spark, data_dir):
    assert_result(
        sites.site3_source_table(spark, data_dir), brute_force.site3_postings(data_dir)
    )


def test_missing_details(spark, data_dir):
    outcomes = brute_force.detail_outcomes(data_dir)
    expected = [
        posting
        | {
            "posting_ref": posting_ref,
            "attempts": len(attempts),
            "last_outcome": ["never_fetched", *attempts][-1],
        }
        for posting in [
            *sql_records(sites.SITE1_POSTINGS, data_dir),
            *brute_force.site3_postings(data_dir),
        ]
        for posting_ref in [posting["url"].rpartition("/")[2]]
        for attempts in [outcomes[posting["source"], posting["run_date"], posting_ref]]
        if "ok" not in attempts
    ]
    assert_result(collection.missing_details(spark, data_dir), expected)


def test_search_yield(spark, data_dir):
    listings = (row for row in brute_force.listings(data_dir) if row["posting_ref"])
    hits = {(row["source"], row["keyword"], row["posting_ref"]) for row in listings}
    search_counts = Counter((source, posting) for source, _, posting in hits)
    exclusive_counts = Counter(
        (source, search)
        for source, search, posting in hits
        if search_counts[source, posting] == 1
    )
    expected = [
        (
            *search,
            posting_count,
            exclusive_counts[search],
            exclusive_counts[search] / posting_count,
        )
        for search, posting_count in Counter(hit[:2] for hit in hits).items()
    ]
    assert (
        collect_tuples(collection.search_yield(spark, data_dir))
        == sorted(expected)
        != []
    )


def test_streamed_listings(spark, data_dir):
    assert_result(
        streams.stream_landed_ingest(spark, data_dir), brute_force.listings(data_dir)
    )


def site_rows(data_dir):
    """Return the rows of all four site tables, sorted by site and then by listing order."""

    def query_in_listing_order(statement):
        return sorted(
            sql_records(statement, data_dir), key=itemgetter("fetch_id", "item_no")
        )

    return [
        *query_in_listing_order(sites.SITE1_POSTINGS),
        *(
            row | {"item_no": row["card_no"]}
            for row in brute_force.site2_postings(data_dir)
        ),
        *(
            row | {"item_no": row["link_no"]}
            for row in brute_force.site3_postings(data_dir)
        ),
        *query_in_listing_order(sites.SITE4_POSTINGS),
    ]


def test_scheduled_run(spark, data_dir, tmp_path):
    assert_result(
        merge.scheduled_daily_run(spark, data_dir),
        merge_with_sql(site_rows(data_dir), data_dir, tmp_path),
    )


def test_lineage(spark, data_dir, tmp_path):
    rows = site_rows(data_dir)
    vacancies = defaultdict(list)
    for row in brute_force.first_per_key(rows, "run_date", "url"):
        vacancies[row["run_date"], row["company"], row["title"]].append(row)
    pages = {page["fetch_id"]: page for page in read_input_rows(data_dir, "list_pages")}
    details = {
        "site1": sql_records(sites.SITE1_DETAIL_PARSE_SQL, data_dir),
        "site3": brute_force.site3_details(data_dir),
    }
    detail_ids = {
        (site, row["run_date"], row["posting_ref"]): row["fetch_id"]
        for site in details
        for row in details[site]
    }

    def add_lineage(posting):
        candidates = vacancies[
            posting["run_date"], posting["company"], posting["title"]
        ]
        retained, *duplicates = (
            {
                "url": row["url"],
                "list_fetch_id": row["fetch_id"],
                "item_no": row["item_no"],
            }
            for row in sorted(
                candidates, key=itemgetter("source", "fetch_id", "item_no")
            )
        )
        detail_id = detail_ids.get(
            (posting["source"], posting["run_date"], posting["url"].rpartition("/")[2])
        )
        return (
            pages[retained["list_fetch_id"]]
            | retained
            | posting
            | {"detail_fetch_id": detail_id, "displaced": duplicates}
        )

    assert_result(
        merge.posting_lineage(spark, data_dir),
        map(add_lineage, merge_with_sql(rows, data_dir, tmp_path)),
    )


def test_file_records(spark, data_dir):
    assert_result(
        collection.read_source_files(spark, data_dir),
        brute_force.file_records(data_dir),
    )


def test_file_audit(spark, data_dir):
    def audit_file(file):
        header, rows = file["header"], file["rows"]
        findings = {
            "has_bom": (file["csv_text"] or "").startswith(brute_force.BOM),
            "missing_columns": ",".join(sorted(set(POSTING_COLUMNS) - set(header))),
            "extra_columns": ",".join(sorted(set(header) - set(POSTING_COLUMNS))),
            "repeated_columns": ",".join(
                sorted({name for name in header if header.count(name) > 1})
            ),
            "records": len(rows),
            "short_records": sum(len(row) < len(header) for row in rows),
            "long_records": sum(any(row[len(header) :]) for row in rows),
        }
        return file | (findings if file["status"] == "ok" else dict.fromkeys(findings))

    assert_result(
        collection.source_file_audit(spark, data_dir),
        map(audit_file, brute_force.parse_collector_files(data_dir)),
    )


def test_file_merge(spark, data_dir, tmp_path):
    rows = sorted(
        brute_force.file_records(data_dir), key=itemgetter("file_id", "record_no")
    )
    assert_result(
        merge.merge_source_files(spark, data_dir),
        merge_with_sql(rows, data_dir, tmp_path),
    )
