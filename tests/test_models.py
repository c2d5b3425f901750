"""Test the models against reference computations and on held-out data."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from ranktide.definitions import get_sql_definition
from ranktide.models import queries, trajectories
from ranktide.models.classifier import classify_top_entries
from ranktide.models.effect import estimate_rank_effect
from ranktide.models.features import build_entry_features
from ranktide.models.forecast import backtest_forecast
from ranktide.models.importance import compute_permutation_importance
from ranktide.models.themes import NO_THEME, compute_theme_ranking
from ranktide.models.trajectories import cluster_trajectories
from ranktide.settings import MAX_GROUP_ROWS, overridden
from ranktide.sources.datasets import read_dataset
from tests.comparison import assert_rows, connect
from tests.rows import day, fact, make_df

SEARCH_KEY = ["search_query", "region_code"]
ENTRY_KEY = [*SEARCH_KEY, "date_extract", "video_id"]
SHAPE_FEATURES = ["level", "spread", "trend"]
LAST_WEEK_FILTER = "date_extract > (SELECT max(date_extract) - 7 FROM videos)"


def select(
    data_dir: str, columns: list[str], definition: str, condition: str = "true"
) -> list:
    sql = f"SELECT {', '.join(columns)} FROM ({get_sql_definition(definition)}) WHERE {condition}"
    return connect(data_dir).sql(sql).fetchall()


def load_entries(data_dir: str, *columns: str) -> pd.DataFrame:
    all_columns = [*ENTRY_KEY, *columns]
    return pd.DataFrame(select(data_dir, all_columns, "entries"), columns=all_columns)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def standardise(values: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(values, axis=0) > 1e-12
    return (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0), np.inf
    )


def roc_auc(is_top: pd.Series, score: pd.Series) -> float:
    n_top = is_top.sum()
    return (
        (score.rank()[is_top].sum() - n_top * (n_top + 1) / 2) / n_top / (~is_top).sum()
    )


def test_rank_regression_matches_closed_form_ridge(spark, either_dir):
    features = ["view_count", "like_count", "comment_count", "age_days"]
    expected = []
    for search_key, pdf in (
        load_entries(either_dir, "rank", *features).dropna().groupby(SEARCH_KEY)
    ):
        if pdf["rank"].nunique() > 1:
            x = standardise(np.log1p(pdf[features].to_numpy(float).clip(0)))
            y = standardise(pdf["rank"].to_numpy(float))
            weights = np.linalg.solve(x.T @ x + np.eye(4), x.T @ y)
            r2 = float(1 - np.mean((y - x @ weights) ** 2))
            expected.append((*search_key, len(pdf), *weights.tolist(), r2))
    assert expected
    assert_rows(queries.rank_regression(spark, either_dir), expected)


def test_forecast_covers_every_video_on_latest_date(spark, awkward_dir):
    forecast_df = queries.tomorrow_rank_outlook(spark, awkward_dir).where(
        "predicted_rank >= 1"
    )
    columns = [*SEARCH_KEY, "date_extract + 1", "video_id", "rank"]
    latest_date_filter = "date_extract = (SELECT max(date_extract) FROM videos)"
    assert_rows(
        forecast_df.drop("predicted_rank"),
        select(awkward_dir, columns, "entries", latest_date_filter),
    )


def test_features_are_unchanged_when_searches_are_split_across_tasks(
    spark, awkward_dir
):
    videos_df = read_dataset(spark, awkward_dir, "videos")
    expected_df = build_entry_features(videos_df)
    with overridden(spark, {MAX_GROUP_ROWS: "4"}):
        assert_rows(build_entry_features(videos_df), expected_df)


def test_models_fall_back_to_baseline_without_training_data(spark):
    videos_df = make_df(
        spark,
        "videos",
        [fact(day_num, n + day_num, f"v{n}") for day_num in (1, 2) for n in range(20)],
    )
    assert_rows(
        classify_top_entries(videos_df).predictions.select("probability"), [(0.5,)] * 40
    )
    forecast_df = backtest_forecast(videos_df).predictions.select("predicted_rank")
    assert_rows(forecast_df, [(n + 1.0,) for n in range(20)])


def assert_clusters_converged(pdf: pd.DataFrame, k: int) -> None:
    points = standardise(pdf[SHAPE_FEATURES].to_numpy())
    labels = pdf.cluster.to_numpy()
    assert sorted(set(labels)) == list(range(k))
    assert pdf.groupby("cluster")["level"].mean().is_monotonic_increasing
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(k)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroid == labels) >= 0.98


def test_trajectory_features_match_reference_and_clusters_converge(spark, either_dir):
    clusters_df = queries.rank_trajectory_clusters(spark, either_dir)
    expected = []
    for trajectory_key, pdf in load_entries(either_dir, "rank").groupby(
        [*SEARCH_KEY, "video_id"]
    ):
        if len(pdf) >= 7:
            log_ranks = np.log(pdf["rank"].to_numpy(float))
            day_offsets = [
                (date - pdf.date_extract.iloc[0]).days for date in pdf.date_extract
            ]
            features = (
                log_ranks.mean(),
                log_ranks.std(),
                np.polyfit(day_offsets, log_ranks, 1)[0],
            )
            expected.append((*trajectory_key, *map(float, features)))
    assert_rows(clusters_df.drop("cluster"), expected)
    assert_clusters_converged(to_pandas(clusters_df), 5)


@pytest.mark.parametrize(
    "ranks", [[7] * 3, [1, 2, 900], [1] * 200 + [2, 500, 501, 502]], ids=len
)
def test_cluster_count_is_capped_by_distinct_trajectories(spark, ranks):
    videos = [
        fact(day_num, rank, f"v{n}")
        for n, rank in enumerate(ranks)
        for day_num in range(7)
    ]
    clusters_df = cluster_trajectories(make_df(spark, "videos", videos))
    assert_clusters_converged(to_pandas(clusters_df), len(set(ranks)))


def test_raises_when_kmeans_returns_too_few_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        trajectories, "KMeans", lambda k, **kwargs: KMeans(k=k - 1, **kwargs)
    )
    monkeypatch.setattr(trajectories, "MAX_STARTS", 1)
    videos = [
        fact(day_num, rank, f"v{rank}") for rank in (1, 5, 9) for day_num in range(7)
    ]
    with pytest.raises(ArithmeticError, match="only 2 of 3"):
        cluster_trajectories(make_df(spark, "videos", videos))


def test_importance_is_zero_and_unranked_without_predictive_features(spark):
    videos = [fact(1, rank, f"v{rank}") for rank in range(1, 61)]
    pdf = to_pandas(compute_permutation_importance(make_df(spark, "videos", videos)))
    assert len(pdf) and pdf.place.isna().all() and (pdf.importance == 0).all()


@pytest.mark.parametrize("n_days", [7, 16])
def test_importance_ranks_predictive_feature_first(spark, n_days):
    rng = Random(2)
    videos = [
        fact(day_num, rank, f"v{rng.random()}", like_count=9000 // rank)
        | {"view_count": rng.randrange(99)}
        for day_num in range(n_days)
        for rank in range(1, 61)
    ]
    pdf = to_pandas(compute_permutation_importance(make_df(spark, "videos", videos)))
    top_features_pdf = pdf[pdf.place == 1]
    assert sorted(top_features_pdf.band) == ["1-10", "11-50", "51-100"]
    assert (top_features_pdf.attribute == "likes").all() and (
        top_features_pdf.importance > 0.9
    ).all()
    assert pdf.groupby("band").importance.sum().tolist() == pytest.approx([1, 1, 1])


def test_themes_separate_videos_by_vocabulary(spark):
    rng = Random(4)
    topics = [["cat", "kitten", "purr", "paw"], ["car", "engine", "wheel", "road"]]

    def make_description(rank: int) -> str:
        return " ".join(
            [*rng.sample(topics[rank > 10], 3), "the", "https://link.example/a"]
        )

    videos = [
        fact(1, rank, f"v{rank}", description=make_description(rank))
        for rank in range(1, 21)
    ]
    ranking_df = compute_theme_ranking(
        make_df(spark, "videos", [*videos, fact(1, 21, "untitled")]), n_themes=2
    )
    top_theme, second_theme, unassigned = ranking_df.orderBy("mean_rank").collect()

    assert [
        set(row.keywords.split(", ")[:4]) for row in (top_theme, second_theme)
    ] == list(map(set, topics))
    assert (top_theme.n_videos, top_theme.mean_rank, top_theme.top_lift) == (
        10,
        5.5,
        pytest.approx(2.1),
    )
    assert (unassigned.theme, unassigned.n_entries) == (NO_THEME, 1)


def test_recovers_five_balanced_topics_and_reassigns_theme_after_title_edit(spark):
    rng = Random(5)

    def make_title(topic: int) -> str:
        return " ".join(f"{'abcde'[topic]}{word}" for word in rng.sample(range(12), 5))

    videos = [
        fact(1, rank, f"v{rank}", title=make_title(rank % 5)) for rank in range(1, 501)
    ]
    videos += [
        fact(day_num, 1, "edited", title=make_title(day_num)) for day_num in (2, 3)
    ]
    pdf = to_pandas(compute_theme_ranking(make_df(spark, "videos", videos)))
    topics = pdf.keywords.map(
        lambda keywords: "".join({word[0] for word in keywords.split(", ")})
    )
    video_counts = pdf.groupby(["date_extract", topics]).n_videos.sum().to_dict()
    assert video_counts == {(day(1), t): 100 for t in "abcde"} | {
        (day(2), "c"): 1,
        (day(3), "d"): 1,
    }


def test_rank_effect_matches_two_way_fixed_effects_ols(spark, either_dir):
    observations = connect(either_dir).sql(
        """
        WITH daily AS (
            SELECT region_code, video_id, date_extract, min(rank) AS rank, max(view_count) AS views
            FROM videos GROUP BY ALL
        )
        SELECT a.*, ln(a.rank) AS x, ln(1.0::DOUBLE + (b.views - a.views)) AS y
        FROM daily a JOIN daily b USING (region_code, video_id)
        WHERE b.date_extract = a.date_extract + 1 AND a.views > 0 AND b.views >= a.views"""
    )

    def fit_slope(pdf: pd.DataFrame, controls: np.ndarray) -> float | None:
        residuals = pdf.x - controls @ np.linalg.lstsq(controls, pdf.x)[0]
        return (
            float(residuals @ pdf.y / (residuals @ residuals))
            if residuals @ residuals >= 1e-9
            else None
        )

    expected = []
    for region, pdf in observations.df().groupby("region_code"):
        dummies = pd.get_dummies(
            pdf[["video_id", "date_extract"]].astype(str)
        ).to_numpy(float)
        slopes = fit_slope(pdf, np.ones((len(pdf), 1))), fit_slope(pdf, dummies)
        expected.append((region, len(pdf), pdf.video_id.nunique(), *slopes))
    assert_rows(queries.rank_view_effect(spark, either_dir), expected, 1e-7)


def test_constant_ranks_yield_pooled_slope_but_null_effect(spark):
    videos = [
        fact(day_num, r, f"v{r}", view_count=day_num * (5 - 2 * r))
        for day_num in (1, 2, 3)
        for r in (1, 2)
    ]
    assert_rows(
        estimate_rank_effect(make_df(spark, "videos", videos)),
        [("RU", 4, 2, -1.0, None)],
    )


def test_every_entry_gets_a_theme_even_with_fewer_videos_than_themes(spark, either_dir):
    ranking_pdf = to_pandas(queries.content_themes(spark, either_dir))
    assert ranking_pdf.n_entries.sum() == len(load_entries(either_dir))


@pytest.mark.parametrize(
    "query",
    [queries.top_ten_classifier, queries.rank_feature_importance],
    ids=lambda q: q.__name__,
)
def test_null_features_do_not_produce_null_predictions(spark, awkward_dir, query):
    pdf = to_pandas(query(spark, awkward_dir))
    assert len(pdf) and pdf.notna().all(axis=None)
