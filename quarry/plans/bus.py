"""Jobs over bus services (``bus_routes``: num, company, pos, stop) and stops (``bus_stops``: id, name).

A service is a (company, num) pair: the same number run by two companies is
two services. Pair queries self-join the distinct (service, stop) calls on
the service key; adaptive execution splits a skewed service partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators.ordering import global_position
from quarry.operators.reach import fewest_groups
from quarry.sources import read_table

SERVICE = ["company", "num"]


def _routes(spark, base):
    return read_table(spark, base, "bus_routes")


def _stops(spark, base):
    return read_table(spark, base, "bus_stops")


def service_stops(routes: DataFrame) -> DataFrame:
    """Distinct (company, num, stop): a loop visiting a stop twice counts once."""
    return routes.select(*SERVICE, "stop").distinct()


def _name_of(stops: DataFrame, stop_id: int):
    return stops.where(F.col("id") == stop_id).select(F.max("name")).scalar()


def bus_direct_connections(spark: SparkSession, base: str) -> DataFrame:
    """For each ordered pair of distinct stops on a common service, the number of such services."""
    calls = service_stops(_routes(spark, base))
    a = calls.select(*SERVICE, F.col("stop").alias("stop_a"))
    b = calls.select(*SERVICE, F.col("stop").alias("stop_b"))
    return (a.join(b, SERVICE).where(F.col("stop_a") != F.col("stop_b"))
            .groupBy("stop_a", "stop_b").agg(F.count(F.lit(1)).alias("n_services")))


BUS_DIRECT_CONNECTIONS_SQL = """
WITH c AS (SELECT DISTINCT company, num, stop FROM bus_routes)
SELECT a.stop AS stop_a, b.stop AS stop_b, count(*) AS n_services
FROM c a JOIN c b ON a.company = b.company AND a.num = b.num AND a.stop <> b.stop
GROUP BY a.stop, b.stop
"""


def bus_connections_by_name(spark: SparkSession, base: str, name_a: str | None = None,
                            name_b: str | None = None) -> DataFrame:
    """Services serving a stop named ``name_a`` and a stop named ``name_b`` (defaults: names of stops 1 and 2)."""
    stops = _stops(spark, base)
    na = F.lit(name_a) if name_a is not None else _name_of(stops, 1)
    nb = F.lit(name_b) if name_b is not None else _name_of(stops, 2)
    calls = service_stops(_routes(spark, base))
    serving = lambda name: (calls.join(stops.where(F.col("name") == name).select(F.col("id").alias("stop")),
                                       "stop", "left_semi").select(*SERVICE).distinct())
    return serving(na).join(serving(nb), SERVICE, "left_semi")


BUS_CONNECTIONS_BY_NAME_SQL = """
WITH na AS (SELECT name FROM bus_stops WHERE id = 1), nb AS (SELECT name FROM bus_stops WHERE id = 2)
SELECT DISTINCT r.company, r.num FROM bus_routes r JOIN bus_stops s ON r.stop = s.id
WHERE s.name = (SELECT name FROM na)
INTERSECT
SELECT DISTINCT r.company, r.num FROM bus_routes r JOIN bus_stops s ON r.stop = s.id
WHERE s.name = (SELECT name FROM nb)
"""


def bus_one_hop_reach(spark: SparkSession, base: str, origin_name: str | None = None) -> DataFrame:
    """Stops on any service through a stop named ``origin_name`` (default: name of stop 1), with the service."""
    stops = _stops(spark, base)
    origin = F.lit(origin_name) if origin_name is not None else _name_of(stops, 1)
    calls = service_stops(_routes(spark, base))
    through = (calls.join(stops.where(F.col("name") == origin).select(F.col("id").alias("stop")), "stop", "left_semi")
               .select(*SERVICE).distinct())
    reach = calls.join(through, SERVICE, "left_semi")
    return (reach.join(stops.select(F.col("id").alias("stop"), "name"), "stop", "left")
            .select("stop", "name", "company", "num"))


BUS_ONE_HOP_REACH_SQL = """
WITH o AS (SELECT name FROM bus_stops WHERE id = 1),
sv AS (SELECT DISTINCT r.company, r.num FROM bus_routes r JOIN bus_stops s ON r.stop = s.id WHERE s.name = (SELECT name FROM o))
SELECT DISTINCT r.stop, s.name, r.company, r.num FROM bus_routes r
JOIN sv ON r.company = sv.company AND r.num = sv.num LEFT JOIN bus_stops s ON r.stop = s.id
"""


def bus_first_stops(spark: SparkSession, base: str, stop: int = 1) -> DataFrame:
    """First stop (smallest pos) of every service calling at ``stop``."""
    routes = _routes(spark, base)
    through = routes.where(F.col("stop") == stop).select(*SERVICE).distinct()
    return (routes.join(through, SERVICE, "left_semi").groupBy(*SERVICE)
            .agg(F.min_by("stop", "pos").alias("first_stop")))


BUS_FIRST_STOPS_SQL = """
SELECT company, num, arg_min(stop, pos) AS first_stop FROM bus_routes r
WHERE (company, num) IN (SELECT company, num FROM bus_routes WHERE stop = 1)
GROUP BY company, num
"""


def _services_per_stop(routes: DataFrame) -> DataFrame:
    return service_stops(routes).groupBy("stop").agg(F.count(F.lit(1)).alias("n_services"))


def bus_stop_service_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every stop with the number of services calling there (0 for none)."""
    per_stop = _services_per_stop(_routes(spark, base)).withColumnRenamed("stop", "id")
    return (_stops(spark, base).join(per_stop, "id", "left")
            .select("id", "name", F.coalesce("n_services", F.lit(0)).cast("bigint").alias("n_services")))


BUS_STOP_SERVICE_COUNTS_SQL = """
SELECT s.id, s.name, count(DISTINCT (r.company, r.num)) FILTER (WHERE r.stop IS NOT NULL) AS n_services
FROM bus_stops s LEFT JOIN bus_routes r ON r.stop = s.id GROUP BY s.id, s.name
"""


def bus_hub_in_first_four(spark: SparkSession, base: str, first: int = 4) -> DataFrame:
    """Per service, whether the busiest stop (most services, ties to smaller id) is among its first calls."""
    routes = _routes(spark, base)
    per_stop = _services_per_stop(routes)
    hub = per_stop.select(F.max_by("stop", F.struct("n_services", (-F.col("stop")).alias("neg")))).scalar()
    rank = F.row_number().over(Window.partitionBy(*SERVICE).orderBy("pos"))
    early = routes.select(*SERVICE, "stop", rank.alias("_r")).where(F.col("_r") <= first)
    return (routes.select(*SERVICE).distinct()
            .join(early.where(F.col("stop") == hub).select(*SERVICE).distinct().withColumn("in_first_four", F.lit(True)),
                  SERVICE, "left")
            .select(*SERVICE, F.coalesce("in_first_four", F.lit(False)).alias("in_first_four")))


BUS_HUB_IN_FIRST_FOUR_SQL = """
WITH ps AS (SELECT stop, count(DISTINCT (company, num)) AS n FROM bus_routes GROUP BY stop),
hub AS (SELECT stop FROM ps ORDER BY n DESC, stop LIMIT 1),
ranked AS (SELECT company, num, stop, row_number() OVER (PARTITION BY company, num ORDER BY pos) AS r FROM bus_routes)
SELECT company, num, bool_or(r <= 4 AND stop = (SELECT stop FROM hub)) AS in_first_four
FROM ranked GROUP BY company, num
"""


def bus_stops_sorted_by_stop(spark: SparkSession, base: str) -> DataFrame:
    """Per service, its (pos, stop) calls sorted by stop, equal stops kept in pos order."""
    routes = _routes(spark, base)
    calls = F.collect_list(F.struct("pos", "stop"))
    return routes.groupBy(*SERVICE).agg(T.sort_pairs_by_last(calls, "pos", "stop").alias("calls"))


BUS_STOPS_SORTED_BY_STOP_SQL = """
SELECT company, num, list({'pos': pos, 'stop': stop} ORDER BY stop, pos) AS calls FROM bus_routes GROUP BY company, num
"""


def bus_stop_names_pinned(spark: SparkSession, base: str, letter: str = "z") -> DataFrame:
    """Stop directory positions with names starting with ``letter`` (any case) first, then by name and id."""
    stops = _stops(spark, base)
    pinned = F.lower(F.left("name", F.lit(1))) == letter.lower()
    ordered = stops.withColumn("_later", ~F.coalesce(pinned, F.lit(False)))
    return global_position(ordered, [F.col("_later"), F.col("name"), F.col("id")], "position").select(
        "id", "name", F.col("position").cast("int").alias("position"))


BUS_STOP_NAMES_PINNED_SQL = """
SELECT id, name, CAST(row_number() OVER (ORDER BY NOT coalesce(lower(left(name, 1)) = 'z', false), name, id) AS INTEGER) AS position
FROM bus_stops
"""


def bus_stop_name_masks(spark: SparkSession, base: str) -> DataFrame:
    """Per stop: its name's two first and two last characters, and later copies of its first character starred."""
    return _stops(spark, base).select("id", T.keep_ends("name").alias("keep_ends"),
                                      T.mask_repeats("name").alias("mask_repeats"))


BUS_STOP_NAME_MASKS_SQL = """
SELECT id, CASE WHEN length(name) < 2 THEN '' ELSE left(name, 2) || right(name, 2) END AS keep_ends,
       left(name, 1) || replace(substring(name, 2), left(name, 1), '*') AS mask_repeats
FROM bus_stops
"""


def stop_name_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Flags of each stop name against LIKE patterns: prefix, suffix, infix, repeat, position, length."""
    n = F.col("name")
    return _stops(spark, base).select(
        "id", "name",
        n.like("Ka%").alias("starts_ka"), n.like("%Road").alias("ends_road"), n.like("%an%").alias("has_an"),
        n.like("%an%an%").alias("has_an_twice"), n.like("_a%").alias("second_a"),
        n.like("__________").alias("length_10"))


STOP_NAME_PATTERNS_SQL = """
SELECT id, name, name LIKE 'Ka%' AS starts_ka, name LIKE '%Road' AS ends_road, name LIKE '%an%' AS has_an,
       name LIKE '%an%an%' AS has_an_twice, name LIKE '_a%' AS second_a, name LIKE '__________' AS length_10
FROM bus_stops
"""


def bus_min_transfers(spark: SparkSession, base: str, origin: int = 1) -> DataFrame:
    """Fewest services needed from ``origin`` to every reachable stop, changing at shared stops."""
    res = fewest_groups(_routes(spark, base), SERVICE, "stop", origin)
    return res.select("stop", F.col("hops").alias("services"))


def bus_one_change_routes(spark: SparkSession, base: str, from_name: str | None = None, to_name: str | None = None) -> DataFrame:
    """Journeys between two named stops with exactly one change: both services and the stop to change at.

    The names default to those of stops 1 and 2. Services run both ways; the
    change stop has neither name.
    """
    stops = read_table(spark, base, "bus_stops")
    calls = read_table(spark, base, "bus_routes").select("company", "num", "stop").distinct()
    name_of = lambda name, k: F.lit(name) if name is not None else stops.where(F.col("id") == k).select("name").scalar()
    start, goal = name_of(from_name, 1), name_of(to_name, 2)

    def leg(name, prefix: str) -> DataFrame:
        serving = calls.join(stops.where(F.col("name") == name).select(F.col("id").alias("stop")), "stop", "left_semi").select("company", "num").distinct()
        return calls.join(serving, ["company", "num"], "left_semi").select(
            F.col("stop").alias("change_stop"), F.col("company").alias(f"{prefix}_company"), F.col("num").alias(f"{prefix}_num"))

    changes = leg(start, "first").join(leg(goal, "second"), "change_stop").where(
        (F.col("first_company") != F.col("second_company")) | (F.col("first_num") != F.col("second_num")))
    named = changes.join(stops.select(F.col("id").alias("change_stop"), F.col("name").alias("change_name")), "change_stop", "left")
    return named.where(F.col("change_name").isNull() | ((F.col("change_name") != start) & (F.col("change_name") != goal))).select(
        "first_company", "first_num", "change_stop", "change_name", "second_company", "second_num")


BUS_ONE_CHANGE_ROUTES_SQL = """
WITH n AS (SELECT (SELECT name FROM bus_stops WHERE id = 1) AS a, (SELECT name FROM bus_stops WHERE id = 2) AS b),
c AS (SELECT DISTINCT r.company, r.num, r.stop, s.name FROM bus_routes r LEFT JOIN bus_stops s ON s.id = r.stop)
SELECT DISTINCT x.company AS first_company, x.num AS first_num, x.stop AS change_stop, x.name AS change_name,
       y.company AS second_company, y.num AS second_num
FROM n, c x JOIN c y ON x.stop = y.stop AND (x.company, x.num) <> (y.company, y.num)
WHERE (x.name IS NULL OR x.name NOT IN (n.a, n.b))
  AND EXISTS (SELECT 1 FROM c p WHERE p.company = x.company AND p.num = x.num AND p.name = n.a)
  AND EXISTS (SELECT 1 FROM c q WHERE q.company = y.company AND q.num = y.num AND q.name = n.b)
"""
