"""The home page's map, emoji cloud and sentiment pies, kept live from the post stream.

Each micro-batch adds up its posts per panel, term and minute of creation. A
panel at any time is the sum of its last 120 minutes, so a post that lands late
counts in every panel drawn afterwards, and a replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions import geo as G
from skylark.functions import times as TM
from skylark.operators import panels, scoring
from skylark.operators.panels import DEFAULT_NOW, TWO_HOURS
from skylark.operators.sizing import spread
from skylark.plans import sql_fragments as Q
from skylark.plans.inputs import Inputs
from skylark.session import new_run_dir
from skylark.sources.tables import read_stream_table
from skylark.streaming.common import BATCH_COLUMN, BatchTable, run

#: Degrees are added up as decimals, so means do not depend on the order of the posts.
DEGREES = "decimal(18,15)"
MINUTES_SCHEMA = "panel string, term string, minute timestamp, n long, lat decimal(28,15), lon decimal(28,15)"


def _summed(minutes: DataFrame) -> DataFrame:
    total = [F.sum(c).cast("decimal(28,15)").alias(c) for c in ("lat", "lon")]
    return minutes.groupBy("panel", "term", "minute").agg(F.sum("n").alias("n"), *total)


class LivePanels:
    """Per-minute counts behind the four panels, under one folder.

    `add` takes batches of scored posts, so an enrichment stream can feed the
    panels as one of its serving tables.
    """

    def __init__(self, path: str, precision: int = 2):
        self._minutes, self._precision = BatchTable(path), precision

    def add(self, scored: DataFrame, batch_id: int) -> None:
        """Count a batch of scored posts; adding the same batch again changes nothing."""
        point = G.parse_location(F.col("location"))
        timed = scored.where(F.col("created_at").isNotNull()).withColumn("p", point)
        entry = lambda panel, term, lat=F.lit(None), lon=F.lit(None): F.struct(
            F.lit(panel).alias("panel"), term.alias("term"), lat.cast(DEGREES).alias("lat"), lon.cast(DEGREES).alias("lon")
        )
        cell = F.when(F.col("p").isNotNull(), G.geohash(F.col("p.lat"), F.col("p.lon"), self._precision))
        entries = F.array(
            entry("map", cell, F.col("p.lat"), F.col("p.lon")), entry("cloud", F.col("emoji")),
            entry("text_pie", F.col("text_sentiment")), entry("emoji_pie", F.col("emoji_sentiment")),
        )
        found = timed.select(TM.truncate_utc(F.col("created_at"), 60).alias("minute"), F.inline(entries)).where("term is not null")
        self._minutes.write(_summed(found.withColumn("n", F.lit(1))), batch_id)
        self._minutes.compact(scored.sparkSession, batch_id, _summed)

    def at(self, spark: SparkSession, now=DEFAULT_NOW, size: int = 50) -> DataFrame:
        """All four panels for the two hours before `now`, a whole minute: panel, term, n, lat, lon, weight, share."""
        end = TM.to_instant(now)
        minutes = self._minutes.read(spark, MINUTES_SCHEMA).drop(BATCH_COLUMN)
        recent = minutes.where((F.col("minute") >= TM.ts_literal(end - TWO_HOURS)) & (F.col("minute") < TM.ts_literal(end)))
        terms = _summed(recent.withColumn("minute", F.lit(None))).drop("minute")

        def of(panel: str, term: str) -> DataFrame:
            return terms.where(F.col("panel") == panel).select(F.col("term").alias(term), "n", "lat", "lon")

        parts = {
            "map": of("map", "term").select("term", "n", *((F.col(c) / F.col("n")).cast("double").alias(c) for c in ("lat", "lon"))),
            "cloud": panels.cloud_weights(of("cloud", "emoji"), size).withColumnRenamed("emoji", "term"),
            "text_pie": panels.shares(of("text_pie", "label")).withColumnRenamed("label", "term"),
            "emoji_pie": panels.shares(of("emoji_pie", "label")).withColumnRenamed("label", "term"),
        }
        columns = {"n": "long", "lat": "double", "lon": "double", "weight": "double", "share": "double"}
        rows = [
            part.select(F.lit(panel).alias("panel"), "term", *((F.col(c) if c in part.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()))
            for panel, part in parts.items()
        ]
        return rows[0].union(rows[1]).union(rows[2]).union(rows[3])


def panel_stream(spark: SparkSession, folder: str, out: str, trigger=None, max_files_per_trigger=None, precision: int = 2):
    """Run the stream that keeps the panels under `out`; returns its query handle.

    With trigger {"processingTime": "60 seconds"} the panels are refreshed every
    minute until the caller stops the query; started again, it goes on from there.
    """
    inputs, live = Inputs(spark, folder), LivePanels(f"{out}/minutes", precision)
    lexicons = inputs.polarity, inputs.emoji_lexicon

    def each_batch(posts: DataFrame, batch_id: int) -> None:
        live.add(scoring.enrich(spread(posts), *lexicons), batch_id)

    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)


def live_home_panels(spark: SparkSession, folder: str, now=DEFAULT_NOW, precision: int = 2, size: int = 50,
                     out: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Take in all posts landed so far and return the map, cloud and pies of the two hours before `now`."""
    out = out or new_run_dir(spark, "live_panels")
    panel_stream(spark, folder, out, max_files_per_trigger=max_files_per_trigger, precision=precision)
    return LivePanels(f"{out}/minutes", precision).at(spark, now, size)


# Reference SQL (DuckDB, tables registered as views by name), for now = 2026-05-06T00:00:00Z.
LIVE_HOME_PANELS_SQL = f"""
WITH r AS (
  SELECT *, {Q.parse_point('location')} AS p FROM ({Q.ENRICHED})
  WHERE created_at >= TIMESTAMP '2026-05-05 22:00:00' AND created_at < TIMESTAMP '2026-05-06 00:00:00'
),
cloud AS (SELECT emoji AS term, count(*) AS n FROM r WHERE emoji IS NOT NULL GROUP BY 1 ORDER BY n DESC, term LIMIT 50),
texts AS (SELECT text_sentiment AS term, count(*) AS n FROM r GROUP BY 1 ORDER BY n DESC, term LIMIT 5),
moods AS (SELECT emoji_sentiment AS term, count(*) AS n FROM r WHERE emoji_sentiment IS NOT NULL GROUP BY 1 ORDER BY n DESC, term LIMIT 5)
SELECT 'map' AS panel, {Q.geohash('p.lat', 'p.lon')} AS term, count(*) AS n, avg(p.lat) AS lat, avg(p.lon) AS lon,
  CAST(NULL AS DOUBLE) AS weight, CAST(NULL AS DOUBLE) AS share FROM r WHERE p IS NOT NULL GROUP BY 2
UNION ALL SELECT 'cloud', term, n, NULL, NULL, CASE WHEN max(n) OVER () = min(n) OVER () THEN 18
  ELSE 18 + 54 * (ln(n) - ln(min(n) OVER ())) / (ln(max(n) OVER ()) - ln(min(n) OVER ())) END, NULL FROM cloud
UNION ALL SELECT 'text_pie', term, n, NULL, NULL, NULL, n / sum(n) OVER () FROM texts
UNION ALL SELECT 'emoji_pie', term, n, NULL, NULL, NULL, n / sum(n) OVER () FROM moods
"""
