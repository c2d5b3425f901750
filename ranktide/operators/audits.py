"""Audits of fetched, archived and loaded data that identify what needs to be rerun."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    when,
    zeroifnull,
)

from ranktide.functions.responses import LOOKUP_PARTS, item_count, has_video_id
from ranktide.functions.values import parse_date
from ranktide.operators.clean import rank_hits
from ranktide.operators.extract import MAX_PAGES
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.period import distinct_dates, latest_date
from ranktide.schemas import SEARCH_KEY, SNAPSHOT_KEY
from ranktide.storage import checkpoint_to_parquet


def paging_audit(
    pages: DataFrame, requests: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Summarise pagination per snapshot: calls, failures, lost and short pages, and stop reason.

    A lost page matters because every hit after it moves up in rank.
    """
    calls = pages.select(
        *SNAPSHOT_KEY,
        "page_no",
        "fetch_seq",
        isnull("response").alias("failed"),
        isnull("response.nextPageToken").alias("is_last"),
        item_count().alias("n_items"),
    ).distinct()
    success_seq = when(~col("failed"), col("fetch_seq"))
    per_page = calls.groupBy(
        *SNAPSHOT_KEY, least("page_no", lit(max_pages)).alias("page_no")
    ).agg(
        count("*").alias("n_calls"),
        count_if("failed").alias("n_failed"),
        min_by("is_last", success_seq).alias("is_last"),
        min_by("n_items", success_seq).alias("n_items"),
    )
    # Calls beyond the page limit share one row, so a window partition has at most max_pages + 1 rows.
    page_no = col("page_no")
    is_last = col("is_last")
    last_page = F.min(when(is_last, page_no)).over(Window.partitionBy(*SNAPSHOT_KEY))
    flagged = per_page.withColumn(
        "used", is_last.isNotNull() & (page_no <= least(last_page, lit(max_pages - 1)))
    ).join(requests.select(*SEARCH_KEY, "max_results"), list(SEARCH_KEY), "left")

    is_used = col("used")
    page_span = zeroifnull(F.max(when(is_used, page_no + 1)))
    return flagged.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_failed").alias("n_failed"),
        count_if(is_used).alias("n_pages"),
        zeroifnull(F.sum(when(is_used, col("n_items")))).alias("n_hits"),
        (page_span - count_if(is_used)).alias("n_lost"),
        count_if(is_used & ~is_last & expr("n_items < max_results")).alias("n_short"),
        when(bool_or(is_used & is_last), "end")
        .when(page_span == max_pages, "cap")
        .otherwise("broken")
        .alias("stop_reason"),
    )


def lookup_retry_list(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Return the lookups required by hits that are ``missing``, ``failed`` or ``empty``."""
    lookup_key = ["date_extract", "video_id", "part"]
    required_lookups = (
        pages.select(
            "fetch_seq", "date_extract", col("response.items.id.videoId").alias("ids")
        )
        .distinct()
        .select("date_extract", explode("ids").alias("video_id"))
        .filter(has_video_id())
        .groupBy("date_extract", "video_id")
        .agg(count("*").alias("n_hits"))
        .withColumn("part", explode(lit(list(LOOKUP_PARTS))))
    )
    success_seq = when(isnotnull("response"), col("fetch_seq"))
    n_items = min_by(item_count(), success_seq)
    status = when(n_items > 0, "served").when(n_items == 0, "empty").otherwise("failed")
    statuses = details.groupBy(*lookup_key).agg(status.alias("reason"))
    return (
        required_lookups.join(statuses, lookup_key, "left")
        .fillna({"reason": "missing"})
        .filter("reason != 'served'")
        .select(*lookup_key, "reason", "n_hits")
    )


def missing_snapshots(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Find date ranges with no facts, from each search's start to the warehouse's latest date.

    Gaps are derived from consecutive loaded dates, which avoids generating a date spine.
    """
    loaded_dates = videos.groupBy(*SEARCH_KEY).agg(
        collect_set("date_extract").alias("loaded")
    )
    boundaries = expr("""sort_array(concat(
            array(start_date - 1, latest + 1),
            filter(coalesce(loaded, array()), day -> day >= start_date)
        ))""")
    gaps = expr("""transform(
            slice(fences, 2, size(fences)),
            (day, i) -> struct(fences[i] + 1 AS first_missing, day - 1 AS last_missing)
        )""")
    return (
        requests.join(loaded_dates, list(SEARCH_KEY), "left")
        .withColumn("latest", lit(latest_date(videos)).cast("date"))
        .filter("start_date <= latest")
        .withColumn("fences", boundaries)
        .select(*SEARCH_KEY, inline(gaps))
        .withColumn("n_days", datediff("last_missing", "first_missing") + 1)
        .filter("n_days > 0")
    )


def reconcile_archive(records: DataFrame, videos: DataFrame) -> DataFrame:
    """Compare archived ranks with the stored facts for each archive file and date."""
    entry_key = [*SNAPSHOT_KEY, "video_id"]
    parsed = records.withColumn("date_extract", parse_date(col("date_extract")))
    ids = checkpoint_to_parquet(
        parsed.select("object_key", "hit_seq", *entry_key, "channel_id")
    )
    archived = rank_hits(ids, Groups.measure(ids, ["object_key"])).dropna(
        subset="date_extract"
    )

    # An archive covers few of the stored snapshots, so filter the facts to those first.
    archived_snapshots = ids.select(*SNAPSHOT_KEY).dropna().distinct()
    date_filtered = videos.filter(
        col("date_extract").isin(distinct_dates(archived_snapshots))
    )
    facts = join_lookup(date_filtered, archived_snapshots, SNAPSHOT_KEY, "left_semi")
    stored = facts.groupBy(*entry_key).agg(F.min("rank").alias("stored_rank"))
    comparison = (
        join_lookup(archived, stored, entry_key, "left")
        .groupBy("object_key", *SNAPSHOT_KEY)
        .agg(
            expr("count_if(rank = stored_rank) AS n_same"),
            expr("count_if(rank != stored_rank) AS n_moved"),
            expr("count_if(stored_rank IS NULL) AS n_archive_only"),
        )
    )
    stored_counts = stored.groupBy(*SNAPSHOT_KEY).agg(
        count("stored_rank").alias("n_stored")
    )
    return join_lookup(comparison, stored_counts, SNAPSHOT_KEY, "left").selectExpr(
        *comparison.columns, "zeroifnull(n_stored) - n_same - n_moved AS n_stored_only"
    )
