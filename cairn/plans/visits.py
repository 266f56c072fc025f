"""Visitor behaviour on the web hosts: sessions, the way to checkout, the campaigns
behind it, who else uses a device, and days of unusual traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.as_of import nearest_values
from cairn.operators.graph import component_sizes, connected_groups
from cairn.operators.metrics import daily_metrics
from cairn.operators.sessions import ordered_steps, sessions
from cairn.sources import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events")


def web_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each (user, device): hits less than ``gap_minutes`` apart, also
    across hosts and midnight. Repeated events count once."""
    known = _events(spark, root).where("user_id IS NOT NULL AND device_id IS NOT NULL")
    return sessions(known.distinct(), ["user_id", "device_id"], "event_time", gap_minutes, "host")


WEB_SESSIONS_SQL = """
WITH hits AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL),
gaps AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id, device_id ORDER BY event_time) AS gap
         FROM hits),
numbered AS (
  SELECT *, sum(CASE WHEN gap < INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (
              PARTITION BY user_id, device_id ORDER BY event_time
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps)
SELECT user_id, device_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS hits, count(DISTINCT host) AS hosts
FROM numbered GROUP BY user_id, device_id, session
"""


def host_checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users per host who looked at a product, then opened the cart, then went to
    checkout, each step at the time of the one before or later."""
    path = F.substring_index("url", "?", 1)
    events = _events(spark, root).where("host IS NOT NULL AND user_id IS NOT NULL")
    users = ordered_steps(events, ["host", "user_id"], "event_time", {
        "viewers": path.startswith("/products/"),
        "cart_users": path == "/cart",
        "checkout_users": path == "/checkout"})
    counts = users.groupBy("host").agg(*[F.count(c).alias(c) for c in ("viewers", "cart_users", "checkout_users")])
    return counts.withColumn("conversion", F.col("checkout_users") / F.col("viewers"))


HOST_CHECKOUT_FUNNEL_SQL = """
WITH hits AS (SELECT host, user_id, event_time, split_part(url, '?', 1) AS path FROM web_events
              WHERE host IS NOT NULL AND user_id IS NOT NULL),
viewed AS (SELECT host, user_id, min(event_time) AS at FROM hits WHERE path LIKE '/products/%' GROUP BY host, user_id),
cart AS (SELECT h.host, h.user_id, min(h.event_time) AS at FROM hits h JOIN viewed v USING (host, user_id)
         WHERE h.path = '/cart' AND h.event_time >= v.at GROUP BY h.host, h.user_id),
paid AS (SELECT DISTINCT h.host, h.user_id FROM hits h JOIN cart c USING (host, user_id)
         WHERE h.path = '/checkout' AND h.event_time >= c.at),
counts AS (SELECT v.host, count(*) AS viewers, count(c.user_id) AS cart_users, count(p.user_id) AS checkout_users
           FROM viewed v LEFT JOIN cart c ON c.host = v.host AND c.user_id = v.user_id
           LEFT JOIN paid p ON p.host = v.host AND p.user_id = v.user_id GROUP BY v.host)
SELECT *, CAST(checkout_users AS DOUBLE) / viewers AS conversion FROM counts
"""


def host_traffic_anomalies(spark: SparkSession, root: str, days: int = 7, deviations: int = 3) -> DataFrame:
    """Days whose hits lie more than ``deviations`` standard deviations from the
    mean of the host's ``days`` days before.

    The comparison is made in whole numbers: with sum S and sum of squares Q of n
    days, (n * hits - S)^2 > deviations^2 * (n * Q - S^2).
    """
    events = _events(spark, root)
    last = events.where("host IS NOT NULL AND user_id IS NOT NULL").agg(F.max(F.to_date("event_time"))).first()[0]
    by_host = Window.partitionBy("host").orderBy("activity_date")
    until = F.coalesce(F.date_sub(F.lead("activity_date").over(by_host), 1), F.lit(last))
    filled = (daily_metrics(events).select("host", "activity_date", "hits", until.alias("_until"))
              .select("host", F.col("activity_date").alias("_day"), "hits",
                      F.explode(F.sequence("activity_date", "_until")).alias("activity_date"))
              .withColumn("hits", F.when(F.col("activity_date") == F.col("_day"), F.col("hits")).otherwise(0)))
    before = by_host.rowsBetween(-days, -1)
    hits = F.col("hits").cast("decimal(17,0)")
    summed = filled.select("host", "activity_date", "hits", F.count(F.lit(1)).over(before).alias("_n"),
                           F.sum(hits).over(before).cast("decimal(18,0)").alias("_s"),
                           F.sum(hits * hits).over(before).alias("_q"))
    off = (hits * days - F.col("_s")).cast("decimal(18,0)")
    spread = F.col("_q") * days - F.col("_s") * F.col("_s")
    return summed.where((F.col("_n") == days) & (off * off > spread * deviations ** 2)).select(
        "host", "activity_date", "hits", (F.col("_s").cast("double") / days).alias("baseline_mean"),
        (F.sqrt(spread.cast("double")) / days).alias("baseline_sd"))


HOST_TRAFFIC_ANOMALIES_SQL = """
WITH hits AS (SELECT user_id, device_id, event_time, min(host) AS host FROM web_events
              WHERE user_id IS NOT NULL GROUP BY user_id, device_id, event_time),
daily AS (SELECT host, CAST(event_time AS DATE) AS d, count(*) AS n FROM hits WHERE host IS NOT NULL GROUP BY host, d),
hosts AS (SELECT host, min(d) AS first_d FROM daily GROUP BY host),
ends AS (SELECT max(d) AS last_d FROM daily),
spine AS (SELECT host, CAST(unnest(generate_series(first_d, last_d, INTERVAL 1 DAY)) AS DATE) AS d FROM hosts, ends),
filled AS (SELECT s.host, s.d, coalesce(x.n, 0) AS n FROM spine s LEFT JOIN daily x ON x.host = s.host AND x.d = s.d),
summed AS (SELECT host, d, n, count(*) OVER w AS days, CAST(sum(n) OVER w AS BIGINT) AS s,
                  CAST(sum(n * n) OVER w AS BIGINT) AS q
           FROM filled WINDOW w AS (PARTITION BY host ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT host, d AS activity_date, n AS hits, CAST(s AS DOUBLE) / 7 AS baseline_mean,
       sqrt(CAST(7 * q - s * s AS DOUBLE)) / 7 AS baseline_sd
FROM summed WHERE days = 7 AND (7 * n - s) * (7 * n - s) > 9 * (7 * q - s * s)
"""


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts per host and campaign, by the first and by the last campaign link
    that had brought the user to the host; NULL where none had."""
    events = _events(spark, root).where("host IS NOT NULL AND user_id IS NOT NULL")
    query = F.when(F.instr("url", "?") > 0, F.expr("substring(url, instr(url, '?') + 1)"))
    source = F.get(F.filter(F.split(query, "&", -1), lambda p: p.startswith("utm_source=")), F.lit(0))
    campaign = F.nullif(F.substring(source, len("utm_source=") + 1, 2**31 - 1), F.lit(""))
    moments = events.groupBy("host", "user_id", "event_time").agg(
        F.min(campaign).alias("campaign"),
        F.max(F.substring_index("url", "?", 1) == "/checkout").alias("_checkout"))
    touched = moments.where(F.col("_checkout") | F.col("campaign").isNotNull())
    first = (touched.where(F.col("campaign").isNotNull()).groupBy("host", "user_id")
             .agg(F.min(F.struct("event_time", "campaign")).alias("_first")))
    checkouts = (nearest_values(touched, ["host", "user_id"], "event_time", "campaign").where("_checkout")
                 .join(first, ["host", "user_id"], "left"))
    # A user's first touch of all is also the first before a checkout, unless it came later.
    touches = F.array(
        F.struct(F.when(F.col("_first.event_time") <= F.col("event_time"), F.col("_first.campaign")).alias("campaign"),
                 F.lit(1).alias("first"), F.lit(0).alias("last")),
        F.struct(F.col("before").alias("campaign"), F.lit(0).alias("first"), F.lit(1).alias("last")))
    return (checkouts.select("host", F.inline(touches)).groupBy("host", "campaign")
            .agg(F.sum("first").alias("first_touch"), F.sum("last").alias("last_touch")))


CAMPAIGN_ATTRIBUTION_SQL = """
WITH rows AS (SELECT host, user_id, event_time, split_part(url, '?', 1) = '/checkout' AS checkout,
                     nullif(regexp_extract(url, '^[^?]*[?]((.*?)&)?utm_source=([^&]*)', 3, 's'), '') AS campaign
              FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL),
touches AS (SELECT host, user_id, event_time, min(campaign) AS campaign FROM rows WHERE campaign IS NOT NULL
            GROUP BY host, user_id, event_time),
checkouts AS (SELECT DISTINCT host, user_id, event_time FROM rows WHERE checkout),
credited AS (
  SELECT c.host, c.user_id, c.event_time, arg_min(t.campaign, t.event_time) AS first_c, arg_max(t.campaign, t.event_time) AS last_c
  FROM checkouts c LEFT JOIN touches t ON t.host = c.host AND t.user_id = c.user_id AND t.event_time <= c.event_time
  GROUP BY c.host, c.user_id, c.event_time),
credit AS (SELECT host, first_c AS campaign, 1 AS f, 0 AS l FROM credited UNION ALL SELECT host, last_c, 0, 1 FROM credited)
SELECT host, campaign, CAST(sum(f) AS BIGINT) AS first_touch, CAST(sum(l) AS BIGINT) AS last_touch
FROM credit GROUP BY host, campaign
"""


def anonymous_hit_users(spark: SparkSession, root: str) -> DataFrame:
    """The likely user of each hit without one: whoever used the device last, or
    next if nobody had before."""
    hits = (_events(spark, root).where("device_id IS NOT NULL").groupBy("device_id", "event_time")
            .agg(F.min("user_id").alias("user_id"), F.max(F.col("user_id").isNull()).alias("_anonymous")))
    known = F.when(F.col("user_id").isNotNull(), F.struct("user_id", F.col("event_time").alias("known_at")))
    near = nearest_values(hits.select("device_id", "event_time", "_anonymous", known.alias("_known")),
                          ["device_id"], "event_time", "_known")
    return near.where("_anonymous").select("device_id", "event_time", F.coalesce("before", "after").alias("_near")) \
        .select("device_id", "event_time", "_near.user_id", "_near.known_at")


ANONYMOUS_HIT_USERS_SQL = """
WITH anonymous AS (SELECT DISTINCT device_id, event_time FROM web_events WHERE user_id IS NULL AND device_id IS NOT NULL),
known AS (SELECT device_id, event_time AS at, min(user_id) AS user_id FROM web_events
          WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY device_id, event_time),
times AS (SELECT a.device_id, a.event_time, coalesce(max(CASE WHEN k.at <= a.event_time THEN k.at END), min(k.at)) AS known_at
          FROM anonymous a LEFT JOIN known k ON k.device_id = a.device_id GROUP BY a.device_id, a.event_time)
SELECT t.device_id, t.event_time, k.user_id, t.known_at
FROM times t LEFT JOIN known k ON k.device_id = t.device_id AND k.at = t.known_at
"""


def user_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Users connected by shared devices, over any number of steps: the smallest user
    of the group, its users and its devices."""
    pairs = _events(spark, root).where("user_id IS NOT NULL AND device_id IS NOT NULL").select("user_id", "device_id").distinct()
    groups = component_sizes(connected_groups(pairs, "user_id", "device_id"))
    # A device has one group, so any of its users tells which.
    owners = pairs.groupBy("device_id").agg(F.min("user_id").alias("user_id"))
    devices = (owners.join(groups, "user_id").groupBy("component").agg(F.count(F.lit(1)).alias("group_devices")))
    return groups.join(devices, "component").select(
        "user_id", F.col("component").alias("group_id"), F.col("members").alias("group_users"), "group_devices")


def user_device_monthly_activity(spark: SparkSession, root: str, month: dt.date | None = None) -> DataFrame:
    """Each pair's active days of a month (by its first day), or of every month, as
    a mask with the month's last day on top."""
    day = F.to_date("event_time")
    events = _events(spark, root).where("user_id IS NOT NULL AND device_id IS NOT NULL")
    if month is not None:  # the month before tells who was active then
        events = events.where((day >= F.add_months(F.lit(month), -1)) & (day <= F.last_day(F.lit(month))))
    bit = F.expr("shiftleft(1L, 31 - datediff(last_day(to_date(event_time)), to_date(event_time)))")
    months = (events.groupBy("user_id", "device_id", F.trunc(day, "month").alias("month_date"))
                    .agg(F.bit_or(bit).alias("datelist_int")))
    before = F.lag("month_date").over(Window.partitionBy("user_id", "device_id").orderBy("month_date"))
    marked = months.select("*", F.bit_count("datelist_int").alias("active_days"),
                           F.coalesce(before == F.add_months("month_date", -1), F.lit(False)).alias("active_previous_month"))
    return marked if month is None else marked.where(F.col("month_date") == month)


USER_DEVICE_MONTHLY_ACTIVITY_SQL = """
WITH days AS (SELECT DISTINCT user_id, device_id, CAST(event_time AS DATE) AS d FROM web_events
              WHERE user_id IS NOT NULL AND device_id IS NOT NULL),
months AS (SELECT user_id, device_id, CAST(date_trunc('month', d) AS DATE) AS month_date, count(*) AS n,
                  CAST(sum(CAST(1 AS BIGINT) << CAST(31 - (last_day(d) - d) AS BIGINT)) AS BIGINT) AS datelist_int
           FROM days GROUP BY user_id, device_id, month_date)
SELECT m.user_id, m.device_id, m.month_date, m.datelist_int, CAST(m.n AS INTEGER) AS active_days,
       p.user_id IS NOT NULL AS active_previous_month
FROM months m LEFT JOIN months p ON p.user_id = m.user_id AND p.device_id = m.device_id
  AND p.month_date = m.month_date - INTERVAL 1 MONTH
"""
