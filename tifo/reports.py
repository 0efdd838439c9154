"""The catalogue of ready-made reports, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tifo.plans import (
    audit,
    catalog,
    engagement,
    exports,
    forecasts,
    index,
    ingest,
    matches,
    nested,
    players,
    popularity,
    press,
    sentiment,
    streams,
    trends,
    typed_catalog,
    weekly,
    written,
)

# Every report: a function of (spark, data folder) returning a DataFrame.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "player_index": written.player_index,
    "player_index_simple": index.player_index_simple,
    "approx_player_index": index.approx_player_index,
    "platform_player_index": index.platform_player_index,
    "weekly_player_index": index.weekly_player_index,
    "player_leaderboard": index.player_leaderboard,
    "search_players": index.search_players,
    "value_vs_index": index.value_vs_index,
    "filtered_mentions": sentiment.filtered_mentions,
    "kpi_counts": sentiment.kpi_counts,
    "overall_sentiment": sentiment.overall_sentiment,
    "sentiment_by_platform": sentiment.sentiment_by_platform,
    "sentiment_timeline": sentiment.sentiment_timeline,
    "monthly_sentiment": sentiment.monthly_sentiment,
    "sponsor_sentiment": sentiment.sponsor_sentiment,
    "social_vs_news": sentiment.social_vs_news,
    "sentiment_long": sentiment.sentiment_long,
    "negative_alerts": sentiment.negative_alerts,
    "trending_topics": sentiment.trending_topics,
    "approx_trending_topics": sentiment.approx_trending_topics,
    "top_topics_per_platform": sentiment.top_topics_per_platform,
    "keyword_search": sentiment.keyword_search,
    "topic_overview": sentiment.topic_overview,
    "platform_list": sentiment.platform_list,
    "player_names": players.player_names,
    "compare_players": players.compare_players,
    "compare_players_long": players.compare_players_long,
    "output_by_position": players.output_by_position,
    "unify_posts": written.unified_posts,
    "unify_comments": written.unified_comments,
    "unify_competitors": engagement.unify_competitors,
    "own_followers": engagement.own_followers,
    "engagement_efficiency": engagement.engagement_efficiency,
    "follower_benchmark": engagement.follower_benchmark,
    "merge_competitor_followers": engagement.merge_competitor_followers,
    "likes_by_source": engagement.likes_by_source,
    "likes_histogram": engagement.likes_histogram,
    "likes_density": engagement.likes_density,
    "approx_likes_quantiles": engagement.approx_likes_quantiles,
    "approx_distinct_hashtags": engagement.approx_distinct_hashtags,
    "content_type_engagement": engagement.content_type_engagement,
    "engagement_heatmap": engagement.engagement_heatmap,
    "sponsorship_report": engagement.sponsorship_report,
    "reputation_report": engagement.reputation_report,
    "flatten_twitter_posts": written.twitter_posts,
    "flatten_instagram_posts": written.instagram_posts,
    "parse_tiktok_profiles": nested.parse_tiktok_profiles,
    "hashtag_edges": nested.hashtag_edges,
    "hashtag_degree": nested.hashtag_degree,
    "hashtag_components": nested.hashtag_components,
    "posts_per_day": nested.posts_per_day,
    "profile_engagement": nested.profile_engagement,
    "metric_points": nested.metric_points,
    "parse_match_rows": matches.parse_match_rows,
    "refresh_matches": matches.refresh_matches,
    "match_record": matches.match_record,
    "parse_export_rows": exports.parse_export_rows,
    "sniff_delimiters": exports.sniff_delimiters,
    "clean_exports": exports.clean_exports,
    "null_profile": catalog.null_profile,
    "data_freshness": catalog.data_freshness,
    "export_reports": catalog.export_reports,
    "load_topic_mentions": ingest.load_topic_mentions,
    "future_frame": forecasts.future_frame,
    "forecast_topic_mentions": forecasts.forecast_topic_mentions,
    "forecast_platform_engagement": forecasts.forecast_platform_engagement,
    "stream_mention_ingest": streams.stream_mention_ingest,
    "stream_hourly_mentions": streams.stream_hourly_mentions,
    "stream_negative_alerts": streams.stream_negative_alerts,
    "stream_player_index": streams.stream_player_index,
    "stream_match_upsert": streams.stream_match_upsert,
    "season_form": trends.season_form,
    "platform_sentiment_trend": trends.platform_sentiment_trend,
    "competitor_share_of_voice": trends.competitor_share_of_voice,
    "load_catalog": typed_catalog.load_catalog,
    "match_reaction": trends.match_reaction,
    "follower_growth": trends.follower_growth,
    "topic_velocity": trends.topic_velocity,
    "forecast_backtest": forecasts.forecast_backtest,
    "player_popularity": popularity.player_popularity,
    "popularity_drivers": popularity.popularity_drivers,
    "index_from_exports": written.index_from_exports,
    "data_quality": audit.data_quality,
    "weekly_report": weekly.weekly_report,
    "press_coverage": press.press_coverage,
    "sponsor_exposure": press.sponsor_exposure,
}
