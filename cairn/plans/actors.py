"""Actor dimension jobs: yearly quality classes, cumulative snapshots and the
type-2 history of class and activity.

Actors are the exact ``actor`` string (namesakes merge). A year's class comes
from the mean of that year's non-NULL ratings; snapshots carry the latest
non-NULL class and every credit so far; histories are one row per streak of
equal (class, activity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import changed
from cairn.operators.dimensions import (
    backfill_dimension,
    collect_records,
    cumulate_dimension,
    period_quality,
)
from cairn.operators.history import (
    join_covering,
    mark_streaks,
    scd2_as_of,
    scd2_backfill,
    scd2_increment,
    scd2_increment_as_written,
    scd2_start,
)
from cairn.operators.graph import largest_member, link_distances
from cairn.plans.incremental import run_periods
from cairn.session import fresh_dir
from cairn.sources import read_partition, read_table, replace_partition, write_partition

KEYS = ("actor",)
FIELDS = ("year", "film", "votes", "rating", "filmid")
TRACKED = ("quality_class", "is_active")
FIRST_YEAR, THROUGH, HISTORY_AS_OF = 1970, 2021, 2020
SNAPSHOT_COLUMNS = ("actor", "quality_class", "films", "is_active", "current_year")
SNAPSHOT_CLASSES_SCHEMA = "actor string, quality_class string, is_active boolean, current_year int"
HISTORY_COLUMNS = ("actor", "quality_class", "is_active", "start_date", "end_date", "current_year")


def _films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actor_films")


def _snapshots(spark: SparkSession, root: str, through: int) -> DataFrame:
    return backfill_dimension(_films(spark, root), KEYS, "year", "rating", FIELDS, through,
                              records=None)


def actor_year_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's class per year from the mean of that year's ratings."""
    return period_quality(_films(spark, root), KEYS, "year", "rating").select(
        "actor", "year", "avg_rating", "quality_class", "films")


def actor_year_films(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's credits of one year nested as film records, with the
    year's class."""
    return collect_records(_films(spark, root), KEYS, "year", "rating", FIELDS)


def actors_backfill(spark: SparkSession, root: str, through: int = THROUGH) -> DataFrame:
    """Every yearly cumulative actor snapshot through ``through``, in one job."""
    return backfill_dimension(_films(spark, root), KEYS, "year", "rating", FIELDS, through) \
        .select(*SNAPSHOT_COLUMNS)


def load_actor_years(spark: SparkSession, root: str, store: str,
                     first: int = FIRST_YEAR, through: int = THROUGH) -> None:
    """Advance the stored actors snapshot one year at a time (resumable)."""
    films = _films(spark, root)

    def step(previous, year):
        return cumulate_dimension(previous, films, KEYS, "year", "rating", FIELDS, year)

    run_periods(spark, store, "current_year", list(range(first, through + 1)), step)


def actors_yearly_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored snapshot of 2021 after loading every year from 1970 in turn."""
    store = store or fresh_dir(spark, "actors")
    load_actor_years(spark, root, store)
    return read_partition(spark, store, "current_year", THROUGH).select(*SNAPSHOT_COLUMNS)


def actor_quality_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Yearly snapshots with previous values, a change flag and streak numbers."""
    return mark_streaks(_snapshots(spark, root, THROUGH), KEYS, "current_year", TRACKED).select(
        "actor", "current_year", "quality_class", "is_active", "previous_quality_class",
        "previous_is_active", "change_indicator", "streak_identifier")


def _history(spark: SparkSession, root: str, as_of: int) -> DataFrame:
    return scd2_backfill(_snapshots(spark, root, as_of), KEYS, "current_year", TRACKED, as_of)


def actors_history_scd_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The type-2 history as of 2020, stored as that as-of partition."""
    store = store or fresh_dir(spark, "actors-history")
    replace_partition(_history(spark, root, HISTORY_AS_OF), store, "current_year", HISTORY_AS_OF)
    return read_partition(spark, store, "current_year", HISTORY_AS_OF).select(*HISTORY_COLUMNS)


def actors_history_scd_increment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The 2020 history extended with the 2021 snapshot; the 2021 history is
    stored as its own partition beside the untouched 2020 one."""
    store = store or fresh_dir(spark, "actors-history")
    replace_partition(_history(spark, root, HISTORY_AS_OF), store, "current_year", HISTORY_AS_OF)
    previous = read_partition(spark, store, "current_year", HISTORY_AS_OF)
    snapshot = _snapshots(spark, root, THROUGH).where(F.col("current_year") == THROUGH)
    replace_partition(scd2_increment(previous, snapshot, KEYS, TRACKED, THROUGH), store, "current_year", THROUGH)
    return read_partition(spark, store, "current_year", THROUGH).select(*HISTORY_COLUMNS)


def actors_history_scd_increment_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The 2021 increment with plain comparisons and inner joins: rows with an
    unknown comparison and new actors are lost."""
    previous = _history(spark, root, HISTORY_AS_OF)
    snapshot = _snapshots(spark, root, THROUGH).where(F.col("current_year") == THROUGH)
    return scd2_increment_as_written(previous, snapshot, KEYS, TRACKED, THROUGH).select(
        "actor", "quality_class", "is_active", "start_date", "end_date")


def roll_actor_history(spark: SparkSession, snapshots_store: str, store: str,
                       first: int = FIRST_YEAR, through: int = THROUGH, run: int = 1) -> None:
    """Apply one history increment per year from ``first`` (resumable); each
    year reads only the previous as-of partition and that year's snapshot.
    Column ``run`` keeps the number of the run that stored a year."""

    def step(previous, year):
        snapshot = read_partition(spark, snapshots_store, "current_year", year)
        if snapshot is None:
            # No actor has a snapshot yet in early years: the year is empty.
            snapshot = spark.createDataFrame([], SNAPSHOT_CLASSES_SCHEMA)
        history = (scd2_start(snapshot, KEYS, TRACKED, year) if previous is None
                   else scd2_increment(previous, snapshot, KEYS, TRACKED, year))
        return history.withColumn("run", F.lit(run))

    run_periods(spark, store, "current_year", list(range(first, through + 1)), step)


def actors_history_scd_rolling(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The history maintained year by year from 1970 to 2021."""
    snapshots_store = fresh_dir(spark, "actor-snapshots")
    write_partition(_snapshots(spark, root, THROUGH), snapshots_store, "current_year")
    store = store or fresh_dir(spark, "actors-history-rolling")
    roll_actor_history(spark, snapshots_store, store)
    return read_partition(spark, store, "current_year", THROUGH).select(*HISTORY_COLUMNS)


def actors_history_scd_rolling_partial(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every stored as-of year of a rolling history whose first run stopped after
    2020, with the run that stored it: the second run only adds 2021."""
    snapshots_store = fresh_dir(spark, "actor-snapshots")
    write_partition(_snapshots(spark, root, THROUGH), snapshots_store, "current_year")
    store = store or fresh_dir(spark, "actors-history-rolling")
    roll_actor_history(spark, snapshots_store, store, through=HISTORY_AS_OF, run=1)
    roll_actor_history(spark, snapshots_store, store, run=2)
    return spark.read.parquet(store).select(*HISTORY_COLUMNS, "run")


def actor_class_as_of(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Each actor's class and activity as they stood in ``year``."""
    return scd2_as_of(_history(spark, root, THROUGH), KEYS, TRACKED, year)


def actor_class_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per year, actors whose class changed from the year before, by old and
    new class."""
    snaps = _snapshots(spark, root, THROUGH)
    w = Window.partitionBy(*KEYS).orderBy("current_year")
    marked = snaps.select("current_year", "quality_class",
                          F.lag("quality_class").over(w).alias("from_class"),
                          F.lag("current_year").over(w).alias("_prev_year"))
    moved = marked.where(F.col("_prev_year").isNotNull()
                         & changed([F.col("from_class")], [F.col("quality_class")]))
    return (moved.groupBy("current_year", "from_class", F.col("quality_class").alias("to_class"))
                 .agg(F.count(F.lit(1)).alias("actors")))


def actor_films_repeated_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits (actorid, filmid) stored on more than one row."""
    films = _films(spark, root)
    return (films.groupBy("actorid", "filmid")
                 .agg(F.first("actor").alias("actor"), F.first("year").alias("year"),
                      F.count(F.lit(1)).alias("rows"))
                 .where(F.col("rows") > 1))


def actor_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """One career line per actor: span, active years, credits, distinct
    films, mean rating and the latest non-NULL yearly class.

    Two aggregations that both combine map-side (the career counts, and the
    yearly classes reduced to the latest one), joined on the actor, so an
    actor with a huge share of the credits never gathers them in one task.
    """
    films = _films(spark, root)
    career = films.groupBy(*KEYS).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("active_years"),
        F.count(F.lit(1)).cast("bigint").alias("credits"),
        F.count_distinct("filmid").cast("bigint").alias("distinct_films"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    latest = (period_quality(films.where(F.col("year") <= THROUGH), KEYS, "year", "rating")
              .where(F.col("quality_class").isNotNull())
              .groupBy(*KEYS).agg(F.max_by("quality_class", "year").alias("current_class")))
    return career.join(latest, list(KEYS), "left")


# DuckDB SQL stating what each job above returns, over views named like the tables.

_SNAPSHOT_CTES = """
yearly AS (
  SELECT actor, year, avg(CAST(rating AS DOUBLE)) AS m
  FROM actor_films WHERE year <= {through} GROUP BY actor, year),
classed AS (
  SELECT actor, year,
         CASE WHEN m > 8 THEN 'star' WHEN m >= 7 THEN 'good'
              WHEN m >= 6 THEN 'average' WHEN m IS NOT NULL THEN 'bad' END AS cls
  FROM yearly),
firsts AS (SELECT actor, min(year) AS y0 FROM yearly GROUP BY actor),
spine AS (
  SELECT f.actor, CAST(g.current_year AS INTEGER) AS current_year
  FROM firsts f, LATERAL (SELECT unnest(generate_series(f.y0, {through})) AS current_year) g),
snap AS (
  SELECT s.actor, s.current_year, c.year IS NOT NULL AS is_active,
         last_value(c.cls IGNORE NULLS) OVER (
           PARTITION BY s.actor ORDER BY s.current_year
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quality_class
  FROM spine s LEFT JOIN classed c ON c.actor = s.actor AND c.year = s.current_year)
"""

_HISTORY_SQL = "WITH " + _SNAPSHOT_CTES + """,
marked AS (
  SELECT *, CASE WHEN lag(current_year) OVER w IS NULL THEN 0
                 WHEN quality_class IS DISTINCT FROM lag(quality_class) OVER w
                   OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS chg
  FROM snap WINDOW w AS (PARTITION BY actor ORDER BY current_year)),
streaks AS (
  SELECT *, sum(chg) OVER (PARTITION BY actor ORDER BY current_year
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT actor, quality_class, is_active, CAST(min(current_year) AS INTEGER) AS start_date,
       CAST(max(current_year) AS INTEGER) AS end_date, CAST({through} AS INTEGER) AS current_year
FROM streaks GROUP BY actor, sid, quality_class, is_active
"""

ACTOR_YEAR_QUALITY_SQL = """
SELECT actor, year, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       CASE WHEN avg(CAST(rating AS DOUBLE)) > 8 THEN 'star'
            WHEN avg(CAST(rating AS DOUBLE)) >= 7 THEN 'good'
            WHEN avg(CAST(rating AS DOUBLE)) >= 6 THEN 'average'
            WHEN avg(CAST(rating AS DOUBLE)) IS NOT NULL THEN 'bad' END AS quality_class,
       count(*) AS films
FROM actor_films GROUP BY actor, year
"""

ACTOR_SNAPSHOT_CLASSES_SQL = "WITH " + _SNAPSHOT_CTES.format(through=THROUGH) + """
SELECT actor, quality_class, is_active, current_year FROM snap
"""

ACTOR_QUALITY_STREAKS_SQL = "WITH " + _SNAPSHOT_CTES.format(through=THROUGH) + """,
marked AS (
  SELECT actor, current_year, quality_class, is_active,
         lag(quality_class) OVER w AS previous_quality_class,
         lag(is_active) OVER w AS previous_is_active,
         CAST(CASE WHEN lag(current_year) OVER w IS NULL THEN 0
                   WHEN quality_class IS DISTINCT FROM lag(quality_class) OVER w
                     OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS INTEGER)
           AS change_indicator
  FROM snap WINDOW w AS (PARTITION BY actor ORDER BY current_year))
SELECT *, CAST(sum(change_indicator) OVER (PARTITION BY actor ORDER BY current_year
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS streak_identifier
FROM marked
"""

ACTORS_HISTORY_AS_OF_2020_SQL = _HISTORY_SQL.format(through=HISTORY_AS_OF)
ACTORS_HISTORY_AS_OF_2021_SQL = _HISTORY_SQL.format(through=THROUGH)

# A history as of a year is the last one cut off at that year.
ACTORS_HISTORY_EVERY_YEAR_SQL = """
SELECT h.actor, h.quality_class, h.is_active, h.start_date, least(h.end_date, y.year) AS end_date,
       y.year AS current_year, CASE WHEN y.year <= 2020 THEN 1 ELSE 2 END AS run
FROM (""" + ACTORS_HISTORY_AS_OF_2021_SQL + """) h
JOIN (SELECT CAST(unnest(range(1970, 2022)) AS INTEGER) AS year) y ON h.start_date <= y.year
"""

ACTORS_HISTORY_INCREMENT_AS_WRITTEN_SQL = """
WITH h AS (""" + ACTORS_HISTORY_AS_OF_2020_SQL + """),
s AS (""" + ACTOR_SNAPSHOT_CLASSES_SQL + """),
-- Whether an open interval ends: unknown, and then lost, when a class is NULL.
judged AS (
  SELECT h.*, s.quality_class AS new_class, s.is_active AS new_active,
         s.is_active <> h.is_active OR s.quality_class <> h.quality_class AS ended
  FROM h JOIN s USING (actor) WHERE h.end_date = 2020 AND s.current_year = 2021),
intervals AS (
  SELECT actor, unnest(CASE
    WHEN ended THEN [{'c': quality_class, 'a': is_active, 'f': start_date, 't': 2020},
                     {'c': new_class, 'a': new_active, 'f': 2021, 't': 2021}]
    WHEN NOT ended THEN [{'c': quality_class, 'a': is_active, 'f': start_date, 't': 2021}] END) AS i
  FROM judged)
SELECT actor, i.c AS quality_class, i.a AS is_active, CAST(i.f AS INTEGER) AS start_date,
       CAST(i.t AS INTEGER) AS end_date
FROM intervals
UNION ALL
SELECT actor, quality_class, is_active, start_date, end_date FROM h WHERE end_date < 2020
"""

ACTOR_CLASS_AS_OF_2000_SQL = """
SELECT actor, quality_class, is_active FROM (""" + ACTORS_HISTORY_AS_OF_2021_SQL + """) h
WHERE start_date <= 2000 AND end_date >= 2000
"""

ACTOR_CLASS_TRANSITIONS_SQL = "WITH " + _SNAPSHOT_CTES.format(through=THROUGH) + """,
pairs AS (
  SELECT current_year, lag(quality_class) OVER w AS from_class, quality_class AS to_class,
         lag(current_year) OVER w AS prev_year
  FROM snap WINDOW w AS (PARTITION BY actor ORDER BY current_year))
SELECT current_year, from_class, to_class, count(*) AS actors
FROM pairs WHERE prev_year IS NOT NULL AND from_class IS DISTINCT FROM to_class
GROUP BY current_year, from_class, to_class
"""

ACTOR_FILMS_REPEATED_CREDITS_SQL = """
SELECT actorid, filmid, min(actor) AS actor, min(year) AS year, count(*) AS rows
FROM actor_films GROUP BY actorid, filmid HAVING count(*) > 1
"""

ACTOR_CAREER_SUMMARY_SQL = "WITH " + _SNAPSHOT_CTES.format(through=THROUGH) + """,
career AS (
  SELECT actor, min(year) AS first_year, max(year) AS last_year,
         CAST(count(DISTINCT year) AS INTEGER) AS active_years, count(*) AS credits,
         count(DISTINCT filmid) AS distinct_films, avg(CAST(rating AS DOUBLE)) AS mean_rating
  FROM actor_films GROUP BY actor)
SELECT c.*, s.quality_class AS current_class
FROM career c LEFT JOIN snap s ON s.actor = c.actor AND s.current_year = 2021
"""

_FILM = ("struct_pack(year := f.year, film := f.film, votes := f.votes, rating := f.rating, "
         "filmid := f.filmid)")
_FILM_ORDER = "f.year, f.film, f.votes, f.rating NULLS FIRST, f.filmid"

ACTOR_YEAR_FILMS_SQL = "WITH " + _SNAPSHOT_CTES.format(through=9999) + f"""
SELECT f.actor, f.year, c.cls AS quality_class, list({_FILM} ORDER BY {_FILM_ORDER}) AS films
FROM actor_films f JOIN classed c ON c.actor = f.actor AND c.year = f.year
GROUP BY f.actor, f.year, c.cls
"""


def _backfill_sql(where: str) -> str:
    return "WITH " + _SNAPSHOT_CTES.format(through=THROUGH) + f"""
SELECT s.actor, s.quality_class, list({_FILM} ORDER BY {_FILM_ORDER}) AS films, s.is_active,
       s.current_year
FROM snap s JOIN actor_films f ON f.actor = s.actor AND f.year <= s.current_year
{where}
GROUP BY s.actor, s.quality_class, s.is_active, s.current_year
"""


ACTORS_BACKFILL_SQL = _backfill_sql("")
ACTORS_2021_SNAPSHOT_SQL = _backfill_sql("WHERE s.current_year = 2021")


def actor_idle_spells(spark: SparkSession, root: str) -> DataFrame:
    """Per actor with idle years through 2021: the number of idle spells (runs
    of years without credits between active years, or after the last one) and
    the longest one in years, read off the type-2 history, whose inactive
    streaks are exactly those runs."""
    history = _history(spark, root, THROUGH)
    idle = history.where(~F.col("is_active"))
    length = F.col("end_date") - F.col("start_date") + 1
    # A class change inside an idle run cannot happen (idle years carry the
    # class), so each inactive history row is one whole idle spell.
    return idle.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("idle_spells"),
                                   F.max(length).cast("int").alias("longest_idle_years"))


ACTOR_IDLE_SPELLS_SQL = """
WITH h AS (""" + ACTORS_HISTORY_AS_OF_2021_SQL + """)
SELECT actor, count(*) AS idle_spells, CAST(max(end_date - start_date + 1) AS INTEGER) AS longest_idle_years
FROM h WHERE NOT is_active GROUP BY actor
"""


def film_ratings_by_prior_class(spark: SparkSession, root: str) -> DataFrame:
    """Credits and mean rating per year and by the class that the actors held
    the year before: 'unrated' if they had none yet, 'debut' if it is their first
    year. Repeated credits count once.

    Credits are summed per actor and year first, so an actor joins with a few
    dozen rows, however many credits they have.
    """
    rating = F.col("rating").cast("double")
    credits = (_films(spark, root).distinct().groupBy("actor", "year")
               .agg(F.count(F.lit(1)).alias("credits"), F.sum(rating).alias("_sum"), F.count("rating").alias("_rated"))
               .withColumn("_before", F.col("year") - 1))
    classed = join_covering(credits, _history(spark, root, THROUGH), KEYS, ["quality_class"], "_before")
    prior = F.when(~F.col("covered"), "debut").otherwise(F.coalesce("quality_class", F.lit("unrated")))
    return (classed.groupBy("year", prior.alias("prior_class"))
                   .agg(F.sum("credits").alias("credits"),
                        F.try_divide(F.sum("_sum"), F.sum("_rated")).alias("mean_rating")))


FILM_RATINGS_BY_PRIOR_CLASS_SQL = """
WITH h AS (""" + ACTORS_HISTORY_AS_OF_2021_SQL + """),
c AS (SELECT DISTINCT * FROM actor_films)
SELECT c.year, CASE WHEN h.actor IS NULL THEN 'debut' ELSE coalesce(h.quality_class, 'unrated') END AS prior_class,
       count(*) AS credits, avg(CAST(c.rating AS DOUBLE)) AS mean_rating
FROM c LEFT JOIN h ON h.actor = c.actor AND c.year - 1 BETWEEN h.start_date AND h.end_date
GROUP BY c.year, prior_class
"""


def actor_collaboration_distance(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """How many shared films separate each actor from ``start``, by default the one
    with the most films; NULL for actors whom no chain of films reaches."""
    films = _films(spark, root)
    return link_distances(films, "actorid", "filmid", start or largest_member(films, "actorid", "filmid"))
