"""Checks of the address file: doubled or misplaced points, and misspelt street names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.tables import read_table, written

EARTH_RADIUS_M = 6_371_000.0
#: Names up to this length are indexed by all ways to delete up to two characters, longer ones by thirds.
SHORT_NAME = 40
#: Up to so many places that are far from all others are sent to every task.
FEW_PLACES = 10_000


def usable_points(addresses: DataFrame) -> DataFrame:
    """id_bano, lat and lon of the addresses whose coordinates are plain numbers on the globe.

    Spaces around them are ignored and a comma counts as the decimal point.
    """
    def degrees(name: str, most: int) -> Column:
        text = F.replace(F.trim(name), F.lit(","), F.lit("."))
        number = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
        return F.when(F.abs(number) <= most, number)

    points = addresses.select("id_bano", degrees("latitude", 90).alias("lat"), degrees("longitude", 180).alias("lon"))
    return points.where("lat IS NOT NULL AND lon IS NOT NULL")


def distance_m(squared: Column) -> Column:
    """Great-circle distance in metres of two points on the globe, from the square of the straight distance between them."""
    part = F.sqrt(squared) / (2 * EARTH_RADIUS_M)
    return 2 * EARTH_RADIUS_M * F.asin(F.when(part > 1, 1.0).otherwise(part))


def _cell(width: float | Column, corner: dict[str, Column]) -> Column:
    return F.xxhash64(*(F.floor(value / width) for value in corner.values())).alias("cell")


def cells_in_reach(places: DataFrame, width: float | Column) -> DataFrame:
    """One row per place and cube of ``width`` that holds a part of the globe's surface no farther away than ``reach``."""
    gap, low, high = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for name in "xyz":
        places = places.withColumn(f"c{name}", F.explode(F.sequence(F.floor((F.col(name) - F.col("reach")) / width), F.floor((F.col(name) + F.col("reach")) / width))))
        start, end = F.col(f"c{name}") * width, (F.col(f"c{name}") + 1) * width
        gap += F.pow(F.greatest(start - F.col(name), F.col(name) - end, F.lit(0.0)), 2)
        low += F.pow(F.greatest(start - EARTH_RADIUS_M, EARTH_RADIUS_M - end, F.lit(0.0)), 2)
        high += F.pow(F.greatest(F.abs(start - EARTH_RADIUS_M), F.abs(end - EARTH_RADIUS_M)), 2)
    around = places.where((gap <= F.pow("reach", F.lit(2))) & (low <= EARTH_RADIUS_M ** 2 * (1 + 1e-9)) & (high >= EARTH_RADIUS_M ** 2 * (1 - 1e-9)))
    return around.select("id", "x", "y", "z", "reach", F.xxhash64("cx", "cy", "cz").alias("cell"))


def with_reach(places: DataFrame, width: float) -> DataFrame:
    """Add ``reach``, a distance within which each place has another one with a different id.

    The places are sorted along a curve that passes through all of a cube before
    it enters the next, for cubes from ``width`` up to the whole globe.  The
    three places before and after one are close to it, though not always the
    closest.  They are looked for in ranges of even size; a place without any in
    its range reaches around the globe.
    """
    halvings = range(int(2 * EARTH_RADIUS_M / width).bit_length())
    curve = sum((F.shiftleft(F.shiftright(F.floor(F.col(name) / width), bit).bitwiseAND(1), 3 * bit + axis)
                 for bit in halvings for axis, name in enumerate("xyz")), F.lit(0))
    ranges = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = places.withColumn("curve", curve).repartitionByRange(ranges, "curve").withColumn("range", F.spark_partition_id())
    order = Window.partitionBy("range").orderBy("curve")
    beside = [at(F.struct("id", "x", "y", "z"), steps).over(order) for at in (F.lag, F.lead) for steps in (1, 2, 3)]
    squared = [F.when(place["id"] != F.col("id"), sum((F.pow(place[name] - F.col(name), 2) for name in "xyz"), F.lit(0.0))) for place in beside]
    # A hair more than the distance, which rounding could make too small.
    reach = F.coalesce(F.sqrt(F.least(*squared)), F.lit(2 * EARTH_RADIUS_M)) * (1 + 1e-9) + 1e-6
    return dealt.select(*places.columns, reach.alias("reach"))


def nearest_points(points: DataFrame, first_cell_m: float = 50.0, growth: int = 4) -> DataFrame:
    """The nearest other point of each point, however far away.

    Places with several points answer for themselves.  The others stand in
    space, on a sphere.  Each knows how far away its nearest neighbour is at
    most, and looks for it in the few cubes within that reach.  They come in
    widths from ``first_cell_m`` up, each ``growth`` times the one before; a
    place takes the first that is twice its reach, so few points meet in a
    cube.  Wide cubes can hold very many, but few places need them: these are
    sent to all tasks instead of shuffling every point once more.  Returns
    id_bano, nearest_id and distance_m, both NULL for a single point.
    """
    cos_lat = F.cos(F.radians("lat"))
    # Counted from a corner of the cube around the globe, so that one cube can hold it all.
    at = {name: ((value + 1) * EARTH_RADIUS_M).alias(name) for name, value in
          {"x": cos_lat * F.cos(F.radians("lon")), "y": cos_lat * F.sin(F.radians("lon")), "z": F.sin(F.radians("lat"))}.items()}
    places = written(points.groupBy("lat", "lon").agg(F.min("id_bano").alias("id"), F.max("id_bano").alias("other"), F.count("*").alias("points")), "places")
    shared = places.where("points > 1")
    found = points.join(shared.select("lat", "lon", "id", "other"), ["lat", "lon"]).select(
        "id_bano", F.when(F.col("id_bano") == F.col("id"), F.col("other")).otherwise(F.col("id")).alias("nearest_id"), F.lit(0.0).alias("distance_m"))
    nameless = places.where("points = 1 AND id IS NULL").select("id", F.lit(None).cast("string"), F.lit(None).cast("double"))

    named = with_reach(places.where("id IS NOT NULL").select("id", "points", *at.values()), first_cell_m)
    steps = F.greatest(F.ceil(F.log(float(growth), 2 * F.col("reach") / first_cell_m)), F.lit(0))
    seekers = written(named.where("points = 1").select("id", *at, "reach", (F.pow(F.lit(float(growth)), steps) * first_cell_m).alias("width")), "seekers")
    counts = dict(seekers.groupBy("width").count().collect())
    narrow = [width for width in counts if width < 2 * EARTH_RADIUS_M and sum(n for other, n in counts.items() if other >= width) > FEW_PLACES]
    widest = max(narrow, default=0.0)
    near, far = seekers.where(F.col("width") <= widest), seekers.where(F.col("width") > widest)

    others = places.select(F.col("id").alias("near_id"), *(value.alias(f"near_{name}") for name, value in at.items()))
    squared = sum((F.pow(F.col(f"near_{name}") - F.col(name), 2) for name in at), F.lit(0.0))
    neighbour = F.struct(squared.alias("squared"), "near_id").alias("neighbour")

    def in_reach(cells: DataFrame, widths: list[float]) -> DataFrame:
        cubes = others.withColumn("width", F.explode(F.array(*map(F.lit, widths)).cast("array<double>"))).select(
            *others.columns, _cell(F.col("width"), {name: F.col(f"near_{name}") for name in at}))
        return cubes.join(cells, "cell").where((squared <= F.col("reach") * F.col("reach")) & (F.col("id") != F.col("near_id"))).select("id", neighbour)

    # Dealt before they are sorted, so that no task sorts for the join and the groups at once.
    close = in_reach(cells_in_reach(near, F.col("width")), narrow).repartition("id")
    # A far place can have very many in reach, so each task first keeps its best.  One without any other keeps its row.
    distant = in_reach(F.broadcast(cells_in_reach(far, F.col("width"))), [width for width in counts if width > widest])
    distant = distant.union(far.select("id", F.lit(None).cast(distant.schema["neighbour"].dataType)))
    for pairs in (close, distant):
        best = pairs.groupBy("id").agg(F.min("neighbour").alias("best"))
        found = found.union(best.select("id", "best.near_id", distance_m(F.col("best.squared"))))
    return found.union(nameless)


def nearest_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other address of every address with a usable coordinate."""
    return nearest_points(usable_points(read_table(spark, folder, "addresses")))


def _shortened(name: Column) -> Column:
    """The name, and all texts that are left after deleting one or two of its characters."""
    last = F.greatest(F.length(name), F.lit(1))
    fewer = F.transform(F.sequence(F.lit(1), last), lambda i: F.transform(F.sequence(i, last), lambda j: F.concat(
        F.left(name, i - 1), F.substr(name, i + 1, F.greatest(j - i - 1, F.lit(0))), F.substr(name, j + 1))))
    return F.concat(F.array(name), F.flatten(fewer))


def _thirds(name: Column, probe: bool) -> Column:
    """Thirds of a name, or wherever these could stand in it if it had up to two characters more or fewer.

    Two edits leave one of three parts as it is, moved by two places at most.
    """
    def keys(length: Column, moves: range) -> Column:
        third = F.floor(length / 3).cast("int")
        return F.array(*(F.concat_ws("|", length.cast("string"), F.lit(str(part)), F.substr(name, F.greatest(third * part + 1 + move, F.lit(1)), third))
                         for part in range(3) for move in moves))

    length = F.length(name)
    return F.array_distinct(F.flatten(F.array(*(keys(length + d, range(-2, 3)) for d in range(-2, 3))))) if probe else keys(length, range(1))


def similar_streets(addresses: DataFrame) -> DataFrame:
    """Pairs of street names in one town that differ by one or two characters.

    Names are compared in lower case without spaces around them.  Only names
    with an entry of the index in common are compared: two short names that
    differ by up to two edits turn into the same text when up to two characters
    are deleted from each, and two long ones share a third.
    """
    trimmed = {name: F.trim(F.lower(name)) for name in ("nom_commune", "nom_voie")}
    streets = addresses.groupBy(trimmed["nom_commune"].alias("commune"), "code_postal", trimmed["nom_voie"].alias("street")).agg(F.count("*").alias("addresses"))
    streets = written(streets.where("street IS NOT NULL AND commune IS NOT NULL").withColumn("number", F.monotonically_increasing_id()), "streets")

    def entries(names: DataFrame, index: Column) -> DataFrame:
        hashes = F.transform(index, lambda entry: F.xxhash64("commune", "code_postal", entry))
        return names.select("number", F.explode(F.array_distinct(hashes)).alias("entry"))

    def sharing(index: DataFrame, probe: DataFrame) -> DataFrame:
        # A name has hundreds of entries, which Spark's size estimate leaves out: without the hint it would broadcast them.
        both = index.alias("a").join(probe.alias("b").hint("merge"), F.expr("a.entry = b.entry AND a.number <> b.number"))
        return both.select(F.least("a.number", "b.number").alias("number_a"), F.greatest("a.number", "b.number").alias("number_b"))

    short = entries(streets.where(F.length("street") <= SHORT_NAME), _shortened(F.col("street")))
    long = streets.where(F.length("street") >= SHORT_NAME - 1)
    pairs = sharing(short, short).union(sharing(entries(long, _thirds(F.col("street"), False)), entries(long, _thirds(F.col("street"), True)))).distinct()
    for end in "ab":
        pairs = pairs.join(streets.select(F.col("number").alias(f"number_{end}"), F.struct("street", "addresses", "commune", "code_postal").alias(end)), f"number_{end}")
    close = pairs.where("a.commune = b.commune AND a.code_postal <=> b.code_postal").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return close.withColumn("edits", F.levenshtein("a.street", "b.street", 2)).where("edits BETWEEN 1 AND 2").select(
        "a.commune", "a.code_postal", F.col("a.street").alias("street_a"), F.col("b.street").alias("street_b"), "edits",
        F.col("a.addresses").alias("addresses_a"), F.col("b.addresses").alias("addresses_b"))


def misspelt_street_names(spark: SparkSession, folder: str) -> DataFrame:
    """Street names of the same town that differ by one or two characters."""
    return similar_streets(read_table(spark, folder, "addresses"))


MISSPELT_STREET_NAMES_SQL = """
WITH s AS (
  SELECT trim(lower(nom_commune)) AS commune, code_postal, trim(lower(nom_voie)) AS street, count(*) AS n FROM addresses GROUP BY ALL
), c AS (SELECT *, regexp_replace(street, '[^ -~]', '#', 'g') AS plain FROM s),
p AS (
  SELECT a.commune, a.code_postal, a.street AS street_a, b.street AS street_b, a.n AS addresses_a, b.n AS addresses_b
  FROM c a JOIN c b ON a.commune = b.commune AND a.code_postal IS NOT DISTINCT FROM b.code_postal AND a.street < b.street
   AND abs(length(a.street) - length(b.street)) <= 2 AND levenshtein(a.plain, b.plain) <= 2
), d AS (
  -- Letters outside ASCII are several bytes to levenshtein: each becomes one byte that stands for it.
  SELECT *, list_distinct(string_split(regexp_replace(street_a || street_b, '[ -~]', '', 'g'), '')) AS other FROM p
)
SELECT commune, code_postal, street_a, street_b,
       CAST(levenshtein(translate(street_a, array_to_string(other, ''), left('ABCDEFGHIJKLMNOPQRSTUVWXYZ', len(other)::INT)),
                        translate(street_b, array_to_string(other, ''), left('ABCDEFGHIJKLMNOPQRSTUVWXYZ', len(other)::INT))) AS INTEGER) AS edits,
       addresses_a, addresses_b
FROM d WHERE edits BETWEEN 1 AND 2
"""
