"""tifo: Spark-native analytics for a football club's marketing data.

Social and news topic mentions, platform post and comment exports, competitor
profiles, a player roster, press headlines, stored fixture pages and raw CSV
exports are cleaned, unified and turned into a player popularity index,
sentiment and engagement reports, hashtag graphs, a match table and forecasts.
Every operator is a DataFrame -> DataFrame function, so Catalyst plans the
whole job and the work is spread over the cluster.
"""

__version__ = "0.1.0"
