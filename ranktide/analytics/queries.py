"""Entry points that run each report on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.analytics import (
    attributes,
    authority,
    changes,
    channels,
    histories,
    overlap,
    results,
    sketches,
    strength,
    wording,
)
from ranktide.sources.datasets import read_dataset
from ranktide.storage import scratch_path


def _read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "videos")


def _read_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "channels")


def videos_with_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join channel titles to the fact table to build a denormalized dashboard extract."""
    return results.with_channel_titles(
        _read_videos(spark, data_dir), _read_channels(spark, data_dir)
    )


def top_n_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 results for each search and day."""
    return results.filter_top_results(_read_videos(spark, data_dir))


def video_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranked video's age in days as of each snapshot."""
    return results.compute_video_ages(_read_videos(spark, data_dir))


def adjacent_rank_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each result's views and age with those of the result ranked directly above it."""
    return results.compute_adjacent_differences(_read_videos(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per search, per region and overall, counting each video once."""
    return results.compute_dashboard_totals(_read_videos(spark, data_dir))


def channel_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's videos per snapshot, both overall and in the top 100."""
    return channels.count_channel_videos(_read_videos(spark, data_dir))


def channel_total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the views of each channel's ranked videos per snapshot."""
    return channels.total_views(_read_videos(spark, data_dir))


def channel_best_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's best-ranked video and its rank in each snapshot."""
    return channels.get_best_ranks(_read_videos(spark, data_dir))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channels in each snapshot's top 100 with their popularity metrics."""
    return channels.build_leaderboard(
        _read_videos(spark, data_dir), _read_channels(spark, data_dir)
    )


def channel_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's leading channel by views, by top-100 video count and by rank."""
    return channels.get_leading_channels(_read_videos(spark, data_dir))


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure channel concentration in each snapshot's top 100."""
    return channels.compute_concentration(_read_videos(spark, data_dir))


def channel_rolling_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily and rolling 7-day share of all top-100 results."""
    return channels.compute_rolling_visibility(
        _read_videos(spark, data_dir), _read_channels(spark, data_dir)
    )


def channel_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct channel title history from the raw hits, with validity periods."""
    hits = read_dataset(spark, data_dir, "raw_hits")
    return channels.build_title_history(hits, _read_channels(spark, data_dir))


def channel_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's PageRank across all searches, based on the channels it outranks."""
    return authority.compute_channel_pagerank(_read_videos(spark, data_dir))


def channel_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the channels in each search from daily pairwise rank comparisons."""
    return strength.channel_strength(_read_videos(spark, data_dir))


def rank_attribute_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of rank with views, likes, comments and age per snapshot."""
    return attributes.compute_pearson_correlations(_read_videos(spark, data_dir))


def rank_attribute_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of rank with views, likes, comments and age per snapshot."""
    return attributes.compute_spearman_correlations(_read_videos(spark, data_dir))


def channel_views_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate channels' best ranks with their total views within each snapshot."""
    return attributes.compute_channel_views_correlation(_read_videos(spark, data_dir))


def growth_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate day-over-day view growth with rank gain, per search."""
    return attributes.compute_growth_correlation(_read_videos(spark, data_dir))


def rank_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median views, median age and likes per view for each snapshot and rank band."""
    return attributes.compute_band_profile(_read_videos(spark, data_dir))


def publish_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ranking performance by publish weekday and hour."""
    return attributes.publish_time_profile(_read_videos(spark, data_dir))


def top_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos that entered or left a search's top 100 since its previous snapshot."""
    return changes.top_churn(_read_videos(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest rank gains and ten largest rank drops for each search and day."""
    return changes.top_movers(_read_videos(spark, data_dir))


def ranking_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure result overlap and rank correlation between consecutive snapshots of each search."""
    return changes.compute_rank_stability(_read_videos(spark, data_dir))


def rank_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day rank band transition probabilities, including entries and exits."""
    return changes.compute_band_transitions(_read_videos(spark, data_dir))


def ranking_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's day-over-day top-100 turnover with the previous week's average."""
    return changes.compute_rank_volatility(_read_videos(spark, data_dir))


def video_time_to_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days new videos took to appear in a search and to reach its top ten."""
    return histories.compute_time_to_rank(_read_videos(spark, data_dir))


def rank_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's rank change between consecutive appearances in a search."""
    return histories.compute_rank_changes(_read_videos(spark, data_dir))


def top_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's streaks of consecutive snapshots in a search's top 100."""
    return histories.top_streaks(_read_videos(spark, data_dir))


def top_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-100 cohort retention by entry date and days since entry."""
    return histories.top_retention(_read_videos(spark, data_dir))


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's change in views, likes and comments between observed dates."""
    return histories.compute_daily_growth(_read_videos(spark, data_dir))


def edit_rank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a video's mean rank in the week before and after each title or description edit."""
    return histories.compute_edit_effects(_read_videos(spark, data_dir))


def query_match_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video ranks by whether the title or description contains the query terms."""
    return wording.compute_query_match_stats(_read_videos(spark, data_dir))


def title_word_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the title words associated with a top-ten rank in each region."""
    return wording.title_word_lift(_read_videos(spark, data_dir))


def hashtag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and rank statistics for each hashtag in video descriptions."""
    return wording.hashtag_ranking(_read_videos(spark, data_dir))


def region_rank_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's top 100 between regions on the same day."""
    return overlap.compare_regions(_read_videos(spark, data_dir))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search pairs whose top videos have a Jaccard similarity of at least 0.2."""
    return overlap.find_overlapping_searches(_read_videos(spark, data_dir))


def search_topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster searches into topics using connected components of overlapping top results."""
    return overlap.cluster_searches_by_topic(_read_videos(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 7-day distinct video and channel counts per region from stored daily sketches."""
    summary_table = sketches.get_or_create_reach_summary_table(
        spark, scratch_path(spark, "reach")
    )
    sketches.upsert_reach_summaries(_read_videos(spark, data_dir), summary_table)
    return sketches.estimate_distinct_reach(summary_table.read())


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view count quantiles for each rank band and day."""
    return sketches.estimate_view_quantiles(_read_videos(spark, data_dir))


def approx_dominant_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels that account for at least one percent of a region's raw hits."""
    return sketches.find_dominant_channels(read_dataset(spark, data_dir, "raw_hits"))
